"""Load checks compared with reference SQL, plus planted faults for the document rules."""

from __future__ import annotations

import pytest
from comparing import assert_same_rows

from marketlake.plans import checks

CASES = [
    ("null_violations", checks.null_violations, checks.NULL_VIOLATIONS_SQL),
    ("key_violations", checks.key_violations, checks.KEY_VIOLATIONS_SQL),
    ("orphan_references", checks.orphan_references, checks.ORPHAN_REFERENCES_SQL),
    ("check_violations", checks.check_violations, checks.CHECK_VIOLATIONS_SQL),
    ("length_violations", checks.length_violations, checks.LENGTH_VIOLATIONS_SQL),
    ("load_validation_report", checks.load_validation_report, checks.LOAD_VALIDATION_REPORT_SQL),
    ("sku_collisions", checks.sku_collisions, checks.SKU_COLLISIONS_SQL),
    ("zip_prefix_conflicts", checks.zip_prefix_conflicts, checks.ZIP_PREFIX_CONFLICTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_checks_match_sql(spark, sf001, odd_dir, name, job, sql):
    for folder in (sf001, odd_dir):
        assert_same_rows(job(spark, folder), folder, sql)


def test_checks_find_planted_faults(spark, odd_dir):
    report = {(r["table_name"], r["rule"]): r["violations"] for r in checks.load_validation_report(spark, odd_dir).collect()}
    assert report.get(("order_headers", "primary_key"), 0) > 0
    assert report.get(("order_lines", "fk:order_id"), 0) > 0


def test_document_rules(spark):
    # Made-up review documents: score 5, 5.0, "5", 99, missing, null, and a null customer.
    import json

    texts = [
        {"order_id_pg": "a", "product_id_pg": "p", "customer": {"x": 1}, "score": 5, "creation_date": "d"},
        {"order_id_pg": "b", "product_id_pg": "p", "customer": {}, "score": 5.0, "creation_date": "d"},
        {"order_id_pg": "c", "product_id_pg": "p", "customer": {}, "score": "5", "creation_date": "d"},
        {"order_id_pg": "d", "product_id_pg": "p", "customer": {}, "score": 99, "creation_date": "d"},
        {"order_id_pg": "e", "product_id_pg": "p", "customer": {}, "creation_date": "d"},
        {"order_id_pg": "f", "product_id_pg": "p", "customer": {}, "score": None, "creation_date": "d"},
        {"order_id_pg": "g", "product_id_pg": None, "customer": None, "score": 1, "creation_date": None},
    ]
    from pyspark.sql import functions as F

    from marketlake.operators.validation import document_rule_failures

    df = spark.createDataFrame([(t["order_id_pg"], json.dumps(t)) for t in texts], "id string, doc string")
    out = df.select("id", document_rule_failures(F.parse_json("doc"), checks.REVIEW_DOC_REQUIRED,
                                                 checks.REVIEW_DOC_TYPES).alias("f"))
    got = {r["id"]: r["f"] for r in out.collect()}
    assert got == {"a": [], "b": ["type:score"], "c": ["type:score"], "d": [], "e": ["required:score"],
                   "f": ["type:score"], "g": []}


def test_each_document_is_parsed_once(spark):
    # Made-up review documents: a repeated one, one without score, product and date, and one without any value.
    rows = [("a", "p", ("c",), 5, "d"), ("a", "p", ("c",), 5, "d"), ("b", None, ("c",), None, None), (None,) * 5]
    docs = spark.createDataFrame(rows, "order_id_pg string, product_id_pg string, customer struct<customer_id_pg: string>, "
                                       "score int, creation_date string").repartition(2)
    judged = checks.validate_documents(docs, checks.REVIEW_DOC_REQUIRED, checks.REVIEW_DOC_TYPES)
    assert judged._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") == 1
    assert judged.columns == [*docs.columns, "_failed"]
    assert sorted((str(r.order_id_pg), r._failed) for r in judged.collect()) == [
        ("None", ["type:score"]), ("a", []), ("a", []), ("b", ["type:score"])]


def test_document_violations_on_real_documents(spark, odd_dir):
    rows = checks.document_violations(spark, odd_dir).collect()
    assert {r["rule"] for r in rows} <= {"type:score"}
    assert all(r["collection"] == "review_docs" for r in rows)
