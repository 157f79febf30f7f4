"""marketlake: Spark jobs for an online marketplace's exports.

Loads raw order, product, customer, seller, geodata, payment, review and
catalog exports into a validated warehouse, builds product and review
documents, and answers catalog, order-tracking, geographic, delivery,
payment, review and sales questions with Spark DataFrame operators.
"""

__version__ = "0.1.0"
