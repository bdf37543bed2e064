"""Declared schemas and loaders for the member warehouse tables.

Every table is read with an explicit schema, so a zip code such as ``00501``
stays text and a timestamp never picks up the session time zone. ``Tables``
is a lazy name -> DataFrame mapping: a table is only scanned when a plan
uses it, and Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_B = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_F = T.DoubleType()
_M = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "member_month_fact": _schema(
        ("member_month_key", _B), ("member_key", _B), ("member_history_key", _B),
        ("product_key", _B), ("eligibility_key", _B), ("member_month_date", _D),
        ("member_month_year_month", _S), ("member_month_status_desc", _S),
        ("primacy_order", _I), ("age_years", _I), ("gender_code", _S),
        ("cms_age_range_code", _S), ("cms_age_range_desc", _S),
    ),
    "member_dim": _schema(("member_key", _B), ("member_id", _S), ("date_of_death", _D)),
    "member_history_dim": _schema(
        ("member_history_key", _B), ("member_key", _B), ("member_id", _S),
        ("from_date", _D), ("thru_date", _D), ("update_date", _TS),
        ("physical_zip_code", _S), ("physical_county_key", _B),
        ("physical_county_name", _S), ("physical_postal_state_code", _S),
        ("physical_longitude", _F), ("physical_latitude", _F), ("esrd_flag", _S),
    ),
    "product_dim": _schema(
        ("product_key", _B), ("product_type_code", _I), ("product_type_name", _S),
        ("product_name", _S),
    ),
    "eligibility_fact": _schema(
        ("eligibility_key", _B), ("from_date", _D), ("thru_date", _D), ("primacy_order", _I),
        ("medical_coverage_flag", _S), ("pharmacy_coverage_flag", _S),
        ("void_flag", _S), ("deleted_flag", _S),
    ),
    "county_dim": _schema(
        ("county_key", _B), ("fips_county_code", _S), ("county_name", _S), ("state_code", _S),
    ),
    "svi_rank": _schema(
        ("fips", _S), ("from_date", _D), ("thru_date", _D), ("rpl_theme1", _F),
        ("rpl_theme2", _F), ("rpl_theme3", _F), ("rpl_theme4", _F), ("rpl_themes", _F),
    ),
    "condition_fact": _schema(
        ("member_month_key", _B), ("cchg_identification_key", _B), ("cchg_category_cnt", _I),
        ("cchg_grouping_code", _I), ("cchg_grouping_desc", _S), ("cchg_category_code", _I),
        ("cchg_category_desc", _S), ("cancer_severity_code", _I), ("cancer_severity_desc", _S),
        ("cancer_active_code", _I), ("cancer_active_desc", _S), ("copd_severity_code", _I),
        ("copd_severity_desc", _S), ("diabetes_severity_code", _I), ("diabetes_severity_desc", _S),
        ("hypertension_severity_code", _I), ("hypertension_severity_desc", _S),
        ("high_opioid_usage_flag", _S), ("polypharmacy_status_flag", _S),
        ("frequent_er_flag", _S), ("frequent_imaging_flag", _S),
        ("frequent_inpatient_admission_flag", _S), ("comorbidity_flag", _S),
    ),
    "member_pcp_month_fact": _schema(
        ("member_key", _B), ("month_date", _D), ("month_date_key", _I),
        ("practitioner_provider_history_key", _B), ("practice_provider_history_key", _B),
        ("provider_organization_key", _B), ("provider_organization_name", _S),
    ),
    "provider_history_dim": _schema(
        ("provider_history_key", _B), ("provider_full_name", _S), ("provider_type_code", _S),
        ("provider_type_desc", _S), ("primary_specialty_key", _B), ("specialty_desc", _S),
        ("physical_zip_code", _S), ("primary_region", _S), ("physical_longitude", _F),
        ("physical_latitude", _F),
    ),
    "crm_case_history": _schema(
        ("member_crm_case_key", _B), ("member_key", _B), ("member_crm_case_detail_key", _B),
        ("create_date_time", _TS), ("history_date_time", _TS), ("history_status", _S),
    ),
    "claim_line_fact": _schema(
        ("claim_number", _S), ("claim_line_number", _I), ("member_history_key", _B),
        ("claim_status_code", _I), ("claim_type_code", _I), ("service_thru_date", _D),
        ("billed_amt", _M), ("member_denial_amt", _M), ("net_allowed_amt", _M),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of one table under a folder of ``<name>.parquet`` datasets."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables(Mapping[str, DataFrame]):
    """Lazy mapping from table name to DataFrame.

    Either scans ``<root>/<name>.parquet`` on first use, or wraps frames
    that the caller already has (``Tables.of(...)``), for example tables from
    a metastore or a JDBC source.

    Jobs reuse stored models and windows only for the same data. Files tell
    what they hold; for given frames ``as_version`` names it. Without a name,
    results are reused for the same DataFrame objects alone.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, version: str | None = None):
        self.spark = spark
        self.root = root
        self.given: dict[str, DataFrame] = dict(frames or {})
        self.version = version
        self._frames = dict(self.given)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        names = set(self._frames)
        if self.root is not None:
            names |= set(SCHEMAS)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables replaced, e.g. by filtered or cached frames."""
        return Tables(self.spark, self.root, {**self.given, **frames})

    def as_version(self, version: str) -> "Tables":
        """The same tables under a name for what they hold, which finds results stored for that name."""
        return Tables(self.spark, self.root, self.given, version)


def load_tables(spark: SparkSession, source: str | Mapping[str, DataFrame]) -> Tables:
    """Tables from a folder of Parquet datasets, or from given DataFrames."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, str):
        return Tables(spark, source)
    return Tables(spark, None, source)
