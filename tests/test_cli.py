"""The command-line runner resolves jobs by name and writes new output folders only."""

from __future__ import annotations

import pytest

from marketlake import cli
from marketlake.plans import reports


def test_resolve_names():
    assert cli.resolve("reports.product_quality") is reports.product_quality
    with pytest.raises(ValueError):
        cli.resolve("reports.no_such_job")
    with pytest.raises(ValueError):
        cli.resolve("product_quality")


def test_main_writes_output(spark, sf0001, scratch):
    out = f"{scratch}/out"
    cli.main(["reports.catalog_by_category", sf0001, "--output", out], spark=spark)
    assert spark.read.parquet(out).columns == ["product_id", "product_weight_g", "product_category_name_english"]
    with pytest.raises(Exception):
        cli.main(["reports.catalog_by_category", sf0001, "--output", out], spark=spark)
