"""The jobs: curated tables, loads, documents, reports, analytics, checks and layouts."""
