"""Feature roles, fitted preprocessing and the encoded design matrix.

Each model input has a role: ``interval`` (continuous; missing -> training
median), ``count`` (missing -> 0) or ``nominal`` (missing -> its own
category ``missing_value``, then one indicator per training category in
code-point order). The encoded vector is the interval block, the count block
and the one-hot blocks, in spec order.

Fitting is distributed: medians are exact distributed quantiles, categories
are distinct values ranked per column. Only the fitted values (ten medians,
the category lists) reach the driver, where they become the parameters of
built-in MLlib stages, so the fitted preprocessing is a plain
``PipelineModel`` that saves and loads without custom classes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    OneHotEncoder,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlapse.operators.dictionary import look_up
from memberlapse.operators.metrics import exact_quantiles, running_sums

MISSING_CATEGORY = "missing_value"

# The model's feature spec: (name, role) in the order the encoded vector follows
# within each role. An empty role marks the identifier, carried but not modelled.
FEATURE_SPEC = (
    ("member_id", ""),
    ("contact_count", "count"),
    ("paid_count", "count"),
    ("denied_count", "count"),
    ("cc_disease_cnt", "count"),
    ("age", "interval"),
    ("rpl_theme1", "interval"),
    ("rpl_theme2", "interval"),
    ("rpl_theme3", "interval"),
    ("rpl_theme4", "interval"),
    ("rpl_themes", "interval"),
    ("denied_amt", "interval"),
    ("allowed_amt", "interval"),
    ("member_amt", "interval"),
    ("distance_in_km", "interval"),
    ("gender_code", "nominal"),
    ("member_physical_zip_code", "nominal"),
    ("county_name", "nominal"),
    ("provider_organization_name", "nominal"),
    ("practitioner_full_name", "nominal"),
    ("practitioner_primary_region", "nominal"),
    ("practitioner_provider_type_code", "nominal"),
    ("product_type_code", "nominal"),
    ("product_name", "nominal"),
    ("member_esrd_flag", "nominal"),
    ("part_c_flag", "nominal"),
    ("part_d_flag", "nominal"),
    ("cchg_cat_rollup_code", "nominal"),
    ("cchg_cat", "nominal"),
    ("cancer_severity_code", "nominal"),
    ("copd_severity_code", "nominal"),
    ("diabetes_severity_code", "nominal"),
    ("hypertension_severity_code", "nominal"),
    ("high_opioid_usage_flag", "nominal"),
    ("polypharmacy_status_flag", "nominal"),
    ("frequent_er_flag", "nominal"),
    ("frequent_imaging_flag", "nominal"),
    ("frequent_inpatient_admission_flag", "nominal"),
    ("comorbidity_flag", "nominal"),
)

LABEL = "quit_plan"


@dataclass(frozen=True)
class Spec:
    """Column roles of a feature spec."""

    items: tuple[tuple[str, str], ...] = FEATURE_SPEC

    def of(self, role: str) -> list[str]:
        return [n for n, r in self.items if r == role]

    @property
    def interval(self) -> list[str]:
        return self.of("interval")

    @property
    def count(self) -> list[str]:
        return self.of("count")

    @property
    def nominal(self) -> list[str]:
        return self.of("nominal")

    @property
    def list_cols(self) -> list[str]:
        return self.of("list")

    @property
    def inputs(self) -> list[str]:
        return [n for n, r in self.items if r]


DEFAULT_SPEC = Spec()


def _column_names(spark: SparkSession, cols: list[str]) -> DataFrame:
    """A small table of the given column names with their spec position."""
    return spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "position int, column_name string")


def _long_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) rows of the numeric columns, NaN as NULL."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    long = wide.unpivot([], cols, "column_name", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def median_table(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact median of each column's non-missing values (mean of the middle two); 0.0 if none."""
    cols = DEFAULT_SPEC.interval if cols is None else list(cols)
    q = exact_quantiles(_long_numeric(df, cols), "value", (0.5,), by="column_name")
    names = _column_names(df.sparkSession, cols)
    return (names.join(q, "column_name", "left")
            .select("column_name", F.coalesce("quantile", F.lit(0.0)).alias("median"), "position"))


def median_table_approx(df: DataFrame, cols: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Medians from a bounded-rank-error sketch (rank error about n / accuracy); 0.0 if none."""
    cols = DEFAULT_SPEC.interval if cols is None else list(cols)
    q = (_long_numeric(df, cols).groupBy("column_name")
         .agg(F.percentile_approx("value", 0.5, accuracy).alias("quantile")))
    names = _column_names(df.sparkSession, cols)
    return (names.join(q, "column_name", "left")
            .select("column_name", F.coalesce("quantile", F.lit(0.0)).alias("median"), "position"))


def collect_medians(medians: DataFrame) -> dict[str, float]:
    """The fitted medians as a dict (one value per interval column)."""
    return {r["column_name"]: float(r["median"]) for r in medians.collect()}


def filled_numeric(df: DataFrame, medians: dict[str, float], spec: Spec = DEFAULT_SPEC,
                   keep: list[str] = ()) -> DataFrame:
    """Interval columns with missing (NULL or NaN) replaced by medians, counts with missing as 0."""
    interval = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")),
                           F.lit(medians[c])).alias(c) for c in spec.interval]
    counts = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in spec.count]
    return df.select(*keep, *interval, *counts)


def standardization_table(df: DataFrame, medians: dict[str, float], spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Mean, population deviation and scale (deviation, or 1.0 when it is 0) after filling."""
    cols = spec.interval + spec.count
    long = filled_numeric(df, medians, spec).unpivot([], cols, "column_name", "value")
    stats = long.groupBy("column_name").agg(F.avg("value").alias("mean"),
                                           F.stddev_pop("value").alias("std"))
    names = _column_names(df.sparkSession, cols)
    return (names.join(stats, "column_name", "left")
            .select("column_name", "mean", "std",
                    F.when((F.col("std") == 0) | F.col("std").isNull(), F.lit(1.0))
                    .otherwise(F.col("std")).alias("scale"), "position"))


def category_table(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column_name, category, slot): each column's distinct values, missing as 'missing_value',
    in code-point order with 0-based slots."""
    cols = DEFAULT_SPEC.nominal if cols is None else list(cols)
    wide = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(MISSING_CATEGORY)).alias(c) for c in cols])
    distinct = wide.unpivot([], cols, "column_name", "category").distinct()
    ranked = running_sums(distinct.withColumn("_one", F.lit(1)), ["column_name"],
                          [F.col("category").asc()], {"_slot": "_one"})
    return ranked.select("column_name", "category", (F.col("_slot") - 1).cast("int").alias("slot"))


def collect_categories(categories: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Category lists per column in slot order (the one-hot vocabularies)."""
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in categories.orderBy("column_name", "slot").collect():
        out[r["column_name"]].append(r["category"])
    return out


def category_slots(categories: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """(column_name, category, slot_index): the place of every category in the encoded vector."""
    order = _column_names(categories.sparkSession, spec.nominal)
    sizes = categories.groupBy("column_name").agg(F.count(F.lit(1)).alias("_size"))
    # the offsets table has one row per nominal column
    offsets = (order.join(sizes, "column_name", "left").fillna(0, ["_size"])
               .select("column_name", "position", "_size"))
    offsets = running_sums(offsets, [], [F.col("position").asc()], {"_end": "_size"})
    base = len(spec.interval + spec.count)
    offsets = offsets.select("column_name", (F.col("_end") - F.col("_size") + base).alias("_offset"))
    return categories.join(F.broadcast(offsets), "column_name").select(
        "column_name", "category", (F.col("_offset") + F.col("slot")).cast("int").alias("slot_index"))


def encoded_feature_names(categories: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """(slot_index, name, role) of every encoded slot: numeric slots, then one-hot slots."""
    numeric = [(c, "interval") for c in spec.interval] + [(c, "count") for c in spec.count]
    head = categories.sparkSession.createDataFrame([(i, *c) for i, c in enumerate(numeric)], "slot_index int, name string, role string")
    return head.unionByName(category_slots(categories, spec).select(
        "slot_index", F.concat_ws("_", "column_name", "category").alias("name"), F.lit("nominal").alias("role")))


def design_matrix(df: DataFrame, medians: dict[str, float], categories: DataFrame,
                  spec: Spec = DEFAULT_SPEC, key: str = "features_id") -> DataFrame:
    """Long-form encoded rows (key, slot_index, value) for every non-zero slot.

    Numeric slots are the filled values; a nominal value is looked up among the
    fitted categories, so a category unseen when fitting gives no entry.
    """
    numeric_cols = spec.interval + spec.count
    numeric = filled_numeric(df, medians, spec, keep=[key])
    numeric_slots = {c: i for i, c in enumerate(numeric_cols)}
    slot_of = F.create_map(*[x for c, i in numeric_slots.items() for x in (F.lit(c), F.lit(i))])
    num_long = (numeric.unpivot([key], numeric_cols, "column_name", "value")
                .where(F.col("value") != 0)
                .select(key, slot_of[F.col("column_name")].cast("int").alias("slot_index"), "value"))
    nominal = df.select(F.col(key), *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING_CATEGORY)).alias(c)
                                      for c in spec.nominal])
    nom_long = (look_up(nominal.unpivot([key], spec.nominal, "column_name", "category"),
                        category_slots(categories, spec), ["column_name", "category"])
                .select(key, "slot_index", F.lit(1.0).alias("value")))
    return num_long.unionByName(nom_long)


def _sql_double(v: float) -> str:
    return f"{float(v)!r}D"


def fill_stage(medians: dict[str, float], spec: Spec = DEFAULT_SPEC,
               scaling: dict[str, tuple[float, float]] | None = None) -> SQLTransformer:
    """A fitted SQL stage: medians and zeros for numbers (then z-scores when ``scaling``),
    'missing_value' for nominals. Outputs ``_x_<col>`` numeric and ``_c_<col>`` text columns."""
    parts = []
    for c in spec.interval:
        e = f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), CAST(NULL AS DOUBLE)), {_sql_double(medians[c])})"
        parts.append((c, e))
    for c in spec.count:
        parts.append((c, f"coalesce(CAST(`{c}` AS DOUBLE), 0.0D)"))
    exprs = []
    for c, e in parts:
        if scaling is not None:
            mean, scale = scaling[c]
            e = f"(({e}) - {_sql_double(mean)}) / {_sql_double(scale)}"
        exprs.append(f"{e} AS `_x_{c}`")
    for c in spec.nominal:
        exprs.append(f"coalesce(CAST(`{c}` AS STRING), '{MISSING_CATEGORY}') AS `_c_{c}`")
    select = ", ".join(["*", *exprs])
    return SQLTransformer(statement=f"SELECT {select} FROM __THIS__")


LONG_LIST = 1000  # categories


def _indexer(column: str, labels: list[str], categories: DataFrame) -> StringIndexerModel:
    """Numbers the categories of one column in the order of ``labels``. An unseen value gets one more number."""
    names = {"inputCol": f"_c_{column}", "outputCol": f"_i_{column}", "handleInvalid": "keep"}
    if len(labels) > LONG_LIST:
        # Labels are handed over one by one, which takes long for tens of thousands. Spark reads those from the table, in
        # the same order.
        found = categories.where(F.col("column_name") == column).select(F.col("category").alias(names["inputCol"]))
        return StringIndexer(stringOrderType="alphabetAsc", **names).fit(found)
    return StringIndexerModel.from_labels(labels, **names)


def fit_preprocessor(df: DataFrame, spec: Spec = DEFAULT_SPEC, normalize: bool = False,
                     output_col: str = "features", one_hot: bool = True) -> PipelineModel:
    """Fit the preprocessing on ``df`` (the fitting rows only) and return it as a PipelineModel.

    Without ``one_hot`` the vector holds the numbers, then the category number of each nominal column.
    """
    medians = collect_medians(median_table(df, spec.interval)) if spec.interval else {}
    scaling = None
    if normalize and spec.interval + spec.count:
        stats = standardization_table(df, medians, spec).collect()
        scaling = {r["column_name"]: (float(r["mean"]), float(r["scale"])) for r in stats}
    categories = category_table(df, spec.nominal) if spec.nominal else None
    vocab = collect_categories(categories, spec.nominal) if spec.nominal else {}
    fill = fill_stage(medians, spec, scaling)
    # One indexer per column: category lists differ in length. An unseen value
    # gets the extra last index, which the encoder's dropLast turns into all zeros.
    indexers = [_indexer(c, vocab[c], categories) for c in spec.nominal]
    encoder = OneHotEncoder(inputCols=[f"_i_{c}" for c in spec.nominal],
                            outputCols=[f"_o_{c}" for c in spec.nominal], dropLast=True)
    stages = [fill, *indexers]
    if spec.nominal and one_hot:
        sample = fill.transform(df.limit(0))
        for ix in indexers:
            sample = ix.transform(sample)
        stages.append(encoder.fit(sample))
    token_inputs = []
    for c in spec.list_cols:
        tok = RegexTokenizer(inputCol=c, outputCol=f"_t_{c}", pattern=TOKEN_PATTERN, gaps=False,
                             toLowercase=False, minTokenLength=1)
        voc = [r["token"] for r in token_vocabulary(df, c).orderBy("token_index").collect()]
        cv = CountVectorizerModel.from_vocabulary(voc, inputCol=f"_t_{c}", outputCol=f"_v_{c}")
        stages += [SQLTransformer(statement=f"SELECT *, coalesce(`{c}`, '') AS `_s_{c}` FROM __THIS__"),
                   tok.setInputCol(f"_s_{c}"), cv]
        token_inputs.append(f"_v_{c}")
    numbers = [f"_x_{c}" for c in spec.interval + spec.count]
    columns = ([*numbers, *[f"_o_{c}" for c in spec.nominal], *token_inputs] if one_hot
               else [*numbers, *token_inputs, *[f"_i_{c}" for c in spec.nominal]])
    assembler = VectorAssembler(inputCols=columns, outputCol=output_col)
    return PipelineModel(stages + [assembler])


# Tokens are maximal runs of non-whitespace characters (Unicode whitespace separates).
TOKEN_PATTERN = r"(?U)\S+"


def _tokens(df: DataFrame, key: str, col: str) -> DataFrame:
    return (df.select(F.col(key), F.explode(F.regexp_extract_all(F.col(col), F.lit(TOKEN_PATTERN), 0))
                      .alias("token")))


def token_vocabulary(df: DataFrame, col: str) -> DataFrame:
    """Distinct tokens of a text column in code-point order with 0-based ``token_index``."""
    toks = df.select(F.explode(F.regexp_extract_all(F.col(col), F.lit(TOKEN_PATTERN), 0)).alias("token"))
    ranked = running_sums(toks.distinct().withColumn("_one", F.lit(1)), [], [F.col("token").asc()],
                          {"_i": "_one"})
    return ranked.select("token", (F.col("_i") - 1).cast("int").alias("token_index"))


def token_counts(df: DataFrame, key: str, col: str) -> DataFrame:
    """(key, token, token_index, count) for each token present in each row's text."""
    counts = _tokens(df, key, col).groupBy(key, "token").agg(F.count(F.lit(1)).alias("count"))
    return look_up(counts, token_vocabulary(df, col), ["token"]).select(key, "token", "token_index", "count")


def provider_token_counts(spark: SparkSession, source) -> DataFrame:
    """Token counts of practitioner and practice names, the list-role encoding."""
    from memberlapse.sources.tables import load_tables

    prov = load_tables(spark, source)["provider_history_dim"]
    return token_counts(prov, "provider_history_key", "provider_full_name")
