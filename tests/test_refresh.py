"""Staging and the full refresh: failures, retries, resuming and reruns."""

import logging
import shutil

import pytest
from pyspark.sql.functions import lit

from starloom import schemas
from starloom.errors import CopyFailed
from starloom.plans import staging
from starloom.sources.tables import read_table
from tests.support import table, collect_tuples


def test_staging_error_includes_table_name(spark, folder):
    with pytest.raises(CopyFailed, match="stg_sellers could not be staged.*seller_id"):
        staging.stage_source(
            lambda _: spark.range(1), schemas.SOURCES["sellers"], folder
        )


def test_staging_casts_strictly_to_declared_types(spark, folder):
    def stage_payment(installments):
        string_df = table(
            spark,
            schemas.to_string_schema(schemas.PAYMENTS),
            [("o1", "1", "boleto", installments, "2.50")],
        )
        extra_column_df = string_df.withColumn("extra", lit(1))
        return staging.stage_source(
            lambda _: extra_column_df, schemas.SOURCES["payments"], folder
        )

    assert collect_tuples(stage_payment("3")) == [("o1", 1, "boleto", 3, 2.5)]
    with pytest.raises(CopyFailed, match="stg_payments"):
        stage_payment("three")


def test_translation_table_is_optional(spark, sound_dir, folder, caplog):
    products, categories = (
        read_table(spark, sound_dir, name)
        for name in ("src_products", "src_categories")
    )
    folder.replace("stg_categories", categories)
    with caplog.at_level(logging.WARNING):
        assert collect_tuples(staging.translate_categories(products, folder))[0] == (
            "p1",
            "livros",
            "livros",
            None,
        )
    assert "no translation table" in caplog.text

    folder.replace("stg_translation", categories)
    assert collect_tuples(staging.translate_categories(products, folder))[0] == (
        "p1",
        "livros",
        "print",
        "stg_translation",
    )
