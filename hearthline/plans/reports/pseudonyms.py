"""Pseudonymized export of active shelter enrollments."""

import hashlib
import logging
import secrets
from datetime import date
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, sha2, trunc, unhex

from hearthline.defaults import REPORT_DATE
from hearthline.functions.columns import first_matching_label
from hearthline.functions.enrollment import ADULT_AGE, MAX_YOUTH_AGE, is_active_on
from hearthline.operators.skew import salted_join
from hearthline.plans.common import filter_not_null
from hearthline.plans.reports.enrollments import drop_identifiers
from hearthline.plans.reports.profiles import SHELTER
from hearthline.sources.csv_files import publish_csv
from hearthline.sources.folders import new_temp_path
from hearthline.sources.store import publish
from hearthline.sources.tables import InputTables

log = logging.getLogger(__name__)

# Spark redacts a config value from its logs if the key contains "secret".
SECRET_SETTING = "spark.hearthline.export.secret"

# The block size and the two pad bytes of HMAC-SHA256 (RFC 2104).
_BLOCK_BYTES = 64
_HMAC_PADS = {"inner_key": 0x36, "outer_key": 0x5C}


def hmac_sha256(spark: SparkSession, value: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of `value` cast to a string.

    The key is passed as data rather than as a literal so that it does not appear in query plans.
    """
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK_BYTES, b"\0")
    padded_keys = {
        name: [bytes(byte ^ pad for byte in key)] for name, pad in _HMAC_PADS.items()
    }
    keys_df = spark.createDataFrame(pa.table(padded_keys))
    inner_hash = sha2(
        concat(
            keys_df.select("inner_key").scalar(), value.cast("string").cast("binary")
        ),
        256,
    )
    return sha2(concat(keys_df.select("outer_key").scalar(), unhex(inner_hash)), 256)


def pseudonymize(extract: DataFrame, day: date, secret: str) -> DataFrame:
    """Return the enrollments active on `day`, with a client token, an age band and the start month."""
    active_df = (
        filter_not_null(drop_identifiers(extract, SHELTER), "case_number")
        .filter(is_active_on(day))
        .distinct()
    )
    rows_per_client = active_df.groupBy("case_number").agg(
        count("*").alias("client_rows")
    )
    age = col("age")
    age_bands = {
        "25+": age > MAX_YOUTH_AGE,
        "18-24": age >= ADULT_AGE,
        "under 18": age >= 0,
    }
    return salted_join(active_df, rows_per_client, ["case_number"]).select(
        hmac_sha256(extract.sparkSession, col("case_number"), secret).alias(
            "client_token"
        ),
        "program_name",
        "veteran_status",
        first_matching_label(age_bands).alias("age_band"),
        trunc("start_date", "month").alias("start_month"),
        "client_rows",
    )


def pseudonymized_roster_export(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DATE,
    output: str | None = None,
    *,
    secret: str | None = None,
) -> DataFrame:
    """Write the active shelter enrollments as CSV for a third party, without case numbers or exact ages.

    `secret` falls back to the `spark.hearthline.export.secret` config. Exports made with the same secret
    can be joined on their tokens. If neither is set, a random secret is generated for the lifetime of the
    process, so there is no guessable default.
    """
    secret = (
        secret or spark.conf.get(SECRET_SETTING, None) or _generate_ephemeral_secret()
    )
    output = output or new_temp_path(spark, "pseudonymized")
    export_df = publish(
        pseudonymize(InputTables(spark, data_dir).shelter, day, secret),
        f"{output}/export",
    )
    log.info(
        "wrote the pseudonymized export to %s",
        publish_csv(export_df, f"{output}/export_csv"),
    )
    return export_df


@cache
def _generate_ephemeral_secret() -> str:
    log.warning(
        "%s is not set: tokens will not match those of other runs", SECRET_SETTING
    )
    return secrets.token_hex(32)
