"""Data quality: relationship audits, missing and duplicate values, and their remedies.

Audits aggregate each child column by key first (a partial aggregate per
partition), so checking a relationship joins one row per distinct child key
with the distinct parent keys, never every child row.  Orphan rows are then
fetched with a semi-join on the (usually small) set of dangling keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import email_key, tidy
from encore.operators.basics import invoice_keys, invoices, lines
from encore.sources.schemas import FOREIGN_KEYS
from encore.sources.store import Store

CUSTOMER_MISSING = {
    "first_name": "missing_first_name",
    "last_name": "missing_last_name",
    "email": "missing_email",
    "support_rep_id": "missing_support_rep",
}


def _key_check(store: Store, child: str, column: str, parent: str, parent_column: str) -> DataFrame:
    """One row per distinct child key: ``key, n`` (child rows) and ``found`` (parent exists)."""
    keyed = store.table(child).groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    parents = store.table(parent).select(F.col(parent_column).alias("key")).distinct().withColumn(
        "found", F.lit(True)
    )
    return keyed.join(parents, "key", "left")


RELATIONSHIP = ("child_table", "child_column", "parent_table", "parent_column")


def key_checks(store: Store, keys: Sequence[tuple[str, str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """Every relationship's distinct child keys: ``key``, child rows ``n`` and ``found``.

    This is the one pass over the child tables that the audit counts and the
    orphan listing share; a job that needs both writes it once and reads it
    twice.  Keys are ``bigint`` in every relationship, so one table holds all.
    """
    parts = [
        _key_check(store, child, column, parent, parent_column).select(
            F.lit(child).alias("child_table"),
            F.lit(column).alias("child_column"),
            F.lit(parent).alias("parent_table"),
            F.lit(parent_column).alias("parent_column"),
            F.col("key").cast("bigint").alias("key"),
            "n",
            F.col("found").isNotNull().alias("found"),
        )
        for child, column, parent, parent_column in keys
    ]
    return _union(parts)


def foreign_key_audit(
    store: Store,
    keys: Sequence[tuple[str, str, str, str]] = FOREIGN_KEYS,
    checks: DataFrame | None = None,
) -> DataFrame:
    """One row per relationship: child rows, NULL keys and orphan rows (NULL is never an orphan).

    Repeated parent rows change nothing, because parent keys are made distinct.
    ``checks`` is a stored :func:`key_checks` result to count from; a
    relationship with no child rows reports zeros.
    """
    checks = key_checks(store, keys) if checks is None else checks
    counted = checks.groupBy(*RELATIONSHIP).agg(
        F.sum("n").alias("child_rows"),
        F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("null_keys"),
        F.sum(F.when(F.col("key").isNotNull() & ~F.col("found"), F.col("n"))).alias("orphan_rows"),
    )
    listed = store.spark.createDataFrame(list(keys), ", ".join(f"{c} string" for c in RELATIONSHIP))
    return listed.join(counted, list(RELATIONSHIP), "left").select(
        *RELATIONSHIP,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("child_rows", "null_keys", "orphan_rows")],
    )


def dangling_keys(checks: DataFrame) -> DataFrame:
    """The keys of a :func:`key_checks` result that match no parent.

    Stored by themselves they are usually few enough for Spark to send to every
    task, so that finding their rows leaves the child tables where they are.
    """
    return checks.where(F.col("key").isNotNull() & ~F.col("found"))


def orphan_rows(
    store: Store,
    keys: Sequence[tuple[str, str, str, str]] = FOREIGN_KEYS,
    checks: DataFrame | None = None,
) -> DataFrame:
    """Every child row whose non-NULL key matches no parent, tagged with its relationship.

    Rows keep their content as a JSON object in ``row``, so one table holds the
    orphans of relationships whose child tables differ in schema.  The
    dangling keys come from ``checks`` when given: a stored :func:`key_checks`
    result, or only its :func:`dangling_keys`.
    """
    checks = key_checks(store, keys) if checks is None else checks
    keyed = dangling_keys(checks)
    parts = []
    for child, column, parent, parent_column in keys:
        dangling = keyed.where(
            (F.col("child_table") == child) & (F.col("child_column") == column)
            & (F.col("parent_table") == parent) & (F.col("parent_column") == parent_column)
        ).select(F.col("key").alias(column))
        rows = store.table(child).join(dangling, column, "left_semi")
        parts.append(
            rows.select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.lit(parent_column).alias("parent_column"),
                F.col(column).cast("bigint").alias("key"),
                F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("row"),
            )
        )
    return _union(parts)


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def missing_value_profile(df: DataFrame, columns: Mapping[str, str] = CUSTOMER_MISSING) -> DataFrame:
    """NULL counts of several columns in one pass; empty strings are values, not missing."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(alias) for c, alias in columns.items()])


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("email",), count_name: str = "duplicate_count") -> DataFrame:
    """Key values held by more than one row, compared exactly; NULL keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def add_column(df: DataFrame, name: str = "ReleaseYear", dtype: str = "int") -> DataFrame:
    """Append a nullable column of ``dtype``, NULL in every row; an existing name is an error."""
    if any(c.lower() == name.lower() for c in df.columns):
        raise ValueError(f"column {name} already exists")
    return df.withColumn(name, F.lit(None).cast(dtype))


def add_table_column(spark: SparkSession, table: str, name: str = "ReleaseYear", dtype: str = "int") -> DataFrame:
    """Alter a catalog table to add a nullable column, then return the altered table.

    The name is checked against the table's columns in any letter case first,
    so an existing column fails the call before anything is changed.
    """
    current = spark.table(table)
    if any(c.lower() == name.lower() for c in current.columns):
        raise ValueError(f"column {name} already exists in {table}")
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({name} {dtype})")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs column by column with a default; every other value stays as stored."""
    return df.fillna(dict(defaults))


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the smallest ``order_by`` per key; rows with a NULL key all stay.

    The pick is an aggregate (``min_by`` of the whole row), which combines on
    each partition before the shuffle, so a key held by a large share of rows
    is reduced map-side instead of being sorted in one task.
    """
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    cols = df.columns
    keyed = (
        df.where(has_key)
        .groupBy(*keys)
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order_by)).alias("row"))
        .select([F.col(f"row.{c}").alias(c) for c in cols])
    )
    return keyed.unionByName(df.where(~has_key))


def normalize_text(df: DataFrame, columns: Sequence[str], case: str = "upper", keep: str | None = None) -> DataFrame:
    """Trim, collapse inner white space, set the case and turn blanks into NULL.

    ``keep`` names a marker value (such as a placeholder for missing data)
    that is left exactly as it is.
    """
    out = df
    for c in columns:
        cleaned = tidy(F.col(c), case)
        if keep is not None:
            cleaned = F.when(F.col(c) == keep, F.col(c)).otherwise(cleaned)
        out = out.withColumn(c, cleaned)
    return out.select(df.columns)


def duplicate_customer_candidates(store: Store) -> DataFrame:
    """Customers sharing a mailbox once case and surrounding white space are ignored."""
    keyed = store.store_customer.select(email_key(F.col("email")).alias("email_key"), "customer_id").where(
        F.col("email_key").isNotNull()
    )
    return (
        keyed.groupBy("email_key")
        .agg(F.count(F.lit(1)).alias("customer_count"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
        .where(F.col("customer_count") > 1)
    )


def clean_customers(store: Store, placeholder: str = "unknown") -> tuple[DataFrame, DataFrame]:
    """The cleaned customer table and the duplicate rows it dropped.

    In order: location text is tidied and upper-cased; emails are trimmed and
    lower-cased; of rows sharing a cleaned email only the smallest customer id
    stays; missing names, emails and states become ``placeholder``.  The
    placeholder is treated as a missing marker in the fields it fills (never
    tidied, never deduplicated), so cleaning a cleaned table changes nothing.  The
    second frame holds each dropped row with ``kept_customer_id``.
    """
    cols = store.store_customer.columns
    located = normalize_text(store.store_customer, ["city", "country"], "upper")
    located = normalize_text(located, ["state"], "upper", keep=placeholder)
    mailed = located.withColumn(
        "email", F.when(F.col("email") == placeholder, F.col("email")).otherwise(email_key(F.col("email")))
    )
    real = F.col("email").isNotNull() & (F.col("email") != placeholder)
    kept_ids = mailed.where(real).groupBy("email").agg(F.min("customer_id").alias("kept_customer_id"))
    # Rows without an email stay out of the join: they would all meet on one key.
    tagged = mailed.where(real).join(kept_ids, "email")
    survivors = tagged.where(F.col("kept_customer_id") == F.col("customer_id")).select(*cols).unionByName(
        mailed.where(~real).select(*cols)
    )
    dropped = tagged.where(F.col("kept_customer_id") != F.col("customer_id")).select(*cols, "kept_customer_id")
    clean = fill_missing(
        survivors.select(*cols), {c: placeholder for c in ("first_name", "last_name", "email", "state")}
    )
    return clean, dropped


def customer_quality_failures(store: Store) -> DataFrame:
    """Customer rows failing a check, one row per (check, column): missing values and shared emails."""
    cust = store.store_customer
    cols = cust.columns
    row = F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row")
    missing = [
        cust.where(F.col(c).isNull()).select(F.lit("missing").alias("check"), F.lit(c).alias("column_name"), "customer_id", row)
        for c in CUSTOMER_MISSING
    ]
    shared = (
        cust.groupBy("email")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.col("email").alias("shared_email"))
    )
    unmailed = cust.where(F.col("email").isNull())
    several = unmailed.agg(F.count(F.lit(1))).scalar() > 1
    dup = cust.join(shared, F.col("email") == F.col("shared_email"), "left_semi").unionByName(unmailed.where(several)).select(
        F.lit("duplicate").alias("check"), F.lit("email").alias("column_name"), "customer_id", row
    )
    return _union([*missing, dup])


def store_quality_audit(store: Store, checks: DataFrame | None = None) -> DataFrame:
    """One report of 16 checks: four missing customer fields, shared emails, eleven orphan keys.

    ``checks`` is a stored :func:`key_checks` result for the orphan counts.
    """
    cust = store.store_customer
    missing = missing_value_profile(cust, {c: c for c in CUSTOMER_MISSING})
    missing_rows = missing.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failing_rows")) for c in CUSTOMER_MISSING])
        ).alias("m")
    ).select(F.lit("missing").alias("check"), F.lit("store_customer").alias("table_name"), "m.column_name", "m.failing_rows")
    dup = (
        cust.groupBy("email")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("failing_rows"))
        .select(
            F.lit("duplicate").alias("check"),
            F.lit("store_customer").alias("table_name"),
            F.lit("email").alias("column_name"),
            "failing_rows",
        )
    )
    orphans = foreign_key_audit(store, checks=checks).select(
        F.lit("orphan").alias("check"),
        F.col("child_table").alias("table_name"),
        F.col("child_column").alias("column_name"),
        F.col("orphan_rows").alias("failing_rows"),
    )
    return _union([missing_rows, dup, orphans]).withColumn("failing_rows", F.col("failing_rows").cast("bigint"))


def tag_invoices(store: Store) -> DataFrame:
    """Each invoice header once, with the first failing ``reason`` (NULL when accepted).

    A header fails when its customer is missing or unknown, or its date or
    total is missing.
    """
    inv = invoices(store)
    known = store.store_customer.select("customer_id").distinct().withColumn("known", F.lit(True))
    checked = inv.join(known, "customer_id", "left")
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("missing customer_id"))
        .when(F.col("known").isNull(), F.lit("unknown customer_id"))
        .when(F.col("invoice_date").isNull(), F.lit("missing invoice_date"))
        .when(F.col("total").isNull(), F.lit("missing total"))
    )
    return checked.select(*store.invoice.columns, reason.alias("reason"))


def exceptional_tracks(store: Store) -> DataFrame:
    """Sold track ids that do not name exactly one track: ``track_id`` and whether it is ``known``.

    An unknown id has one row, a repeated one a row per stored track. There are
    usually few, so that, stored by themselves, Spark can send them to every
    task and the lines stay where they are.
    """
    stored = store.track.groupBy("track_id").agg(F.count("*").alias("n"))
    sold = store.invoice_line.select("track_id").distinct().join(stored, "track_id", "left")
    rows = F.sequence(F.lit(1), F.coalesce(F.col("n").cast("int"), F.lit(1)))
    return sold.where("n IS NULL OR n > 1").select("track_id", F.col("n").isNotNull().alias("known"), F.explode(rows)).drop("col")


def tag_invoice_lines(store: Store, exceptions: DataFrame | None = None) -> DataFrame:
    """Each invoice line once, with the first failing ``reason`` (NULL when accepted).

    A line fails when its invoice or track is unknown or its price is
    missing; quantity 0 is accepted. ``exceptions`` is a stored
    :func:`exceptional_tracks` result.
    """
    inv = invoice_keys(store).withColumn("has_invoice", F.lit(True))
    exceptions = exceptional_tracks(store) if exceptions is None else exceptions
    checked = lines(store).join(inv, "invoice_id", "left").join(exceptions, "track_id", "left")
    reason = (
        F.when(F.col("has_invoice").isNull(), F.lit("unknown invoice_id"))
        .when(F.col("track_id").isNull() | ~F.coalesce("known", F.lit(True)), F.lit("unknown track_id"))
        .when(F.col("unit_price").isNull(), F.lit("missing unit_price"))
    )
    return checked.select(*store.invoice_line.columns, reason.alias("reason"))


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (without ``reason``) and rejected rows (with it) of a tagged table."""
    cols = [c for c in tagged.columns if c != "reason"]
    return tagged.where(F.col("reason").isNull()).select(cols), tagged.where(F.col("reason").isNotNull())


def clean_invoices(store: Store) -> tuple[DataFrame, DataFrame]:
    """Accepted invoice headers (one row per id) and rejected ones with a reason."""
    return split_tagged(tag_invoices(store))


def clean_invoice_lines(store: Store) -> tuple[DataFrame, DataFrame]:
    """Accepted invoice lines (one row per id) and rejected ones with a reason."""
    return split_tagged(tag_invoice_lines(store))


# Reference SQL (DuckDB).

_FK_PART = """
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, '{pcol}' AS parent_column,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE c.{column} IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE c.{column} IS NOT NULL AND c.{column} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_rows
FROM {child} c
"""

FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    _FK_PART.format(child=c, column=k, parent=p, pcol=pk) for c, k, p, pk in FOREIGN_KEYS
)

MISSING_VALUE_PROFILE_SQL = """
SELECT COUNT(*) FILTER (WHERE first_name IS NULL) AS missing_first_name,
       COUNT(*) FILTER (WHERE last_name IS NULL) AS missing_last_name,
       COUNT(*) FILTER (WHERE email IS NULL) AS missing_email,
       COUNT(*) FILTER (WHERE support_rep_id IS NULL) AS missing_support_rep
FROM store_customer
"""

DUPLICATE_EMAILS_SQL = """
SELECT email, COUNT(*) AS duplicate_count FROM store_customer GROUP BY email HAVING COUNT(*) > 1
"""


FILL_MISSING_CUSTOMER_FIELDS_SQL = """
SELECT customer_id, coalesce(first_name, 'unknown') AS first_name, coalesce(last_name, 'unknown') AS last_name,
       company, address, city, coalesce(state, 'unknown') AS state, country, postal_code, phone,
       coalesce(email, 'unknown') AS email, support_rep_id
FROM store_customer
"""

DEDUPLICATE_CUSTOMERS_SQL = """
SELECT * FROM store_customer
WHERE email IS NULL OR customer_id IN (SELECT MIN(customer_id) FROM store_customer WHERE email IS NOT NULL GROUP BY email)
"""


def _tidy_sql(col: str) -> str:
    squeezed = f"regexp_replace(regexp_replace({col}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '[ \\t\\r\\n]+', ' ', 'g')"
    return f"nullif(upper({squeezed}), '')"


NORMALIZE_CUSTOMER_TEXT_SQL = f"""
SELECT customer_id, first_name, last_name, company, address, {_tidy_sql("city")} AS city,
       {_tidy_sql("state")} AS state, {_tidy_sql("country")} AS country, postal_code, phone, email, support_rep_id
FROM store_customer
"""

DUPLICATE_CUSTOMER_CANDIDATES_SQL = """
WITH k AS (
  SELECT nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS email_key, customer_id FROM store_customer)
SELECT email_key, COUNT(*) AS customer_count, list_sort(list(customer_id)) AS customer_ids
FROM k WHERE email_key IS NOT NULL GROUP BY email_key HAVING COUNT(*) > 1
"""

CLEAN_CUSTOMER_TABLE_SQL = f"""
WITH t AS (
  SELECT customer_id, first_name, last_name, company, address, {_tidy_sql("city")} AS city,
         {_tidy_sql("state")} AS state, {_tidy_sql("country")} AS country, postal_code, phone,
         nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS email, support_rep_id
  FROM store_customer),
k AS (SELECT email, MIN(customer_id) AS kept FROM t WHERE email IS NOT NULL GROUP BY email)
SELECT t.customer_id, coalesce(t.first_name, 'unknown') AS first_name, coalesce(t.last_name, 'unknown') AS last_name,
       t.company, t.address, t.city, coalesce(t.state, 'unknown') AS state, t.country, t.postal_code, t.phone,
       coalesce(t.email, 'unknown') AS email, t.support_rep_id
FROM t LEFT JOIN k ON k.email = t.email
WHERE k.kept IS NULL OR k.kept = t.customer_id
"""

STORE_QUALITY_AUDIT_SQL = (
    "SELECT 'missing' AS \"check\", 'store_customer' AS table_name, 'first_name' AS column_name, "
    "COUNT(*) FILTER (WHERE first_name IS NULL) AS failing_rows FROM store_customer\nUNION ALL\n"
    "SELECT 'missing', 'store_customer', 'last_name', COUNT(*) FILTER (WHERE last_name IS NULL) FROM store_customer\n"
    "UNION ALL\n"
    "SELECT 'missing', 'store_customer', 'email', COUNT(*) FILTER (WHERE email IS NULL) FROM store_customer\nUNION ALL\n"
    "SELECT 'missing', 'store_customer', 'support_rep_id', COUNT(*) FILTER (WHERE support_rep_id IS NULL) "
    "FROM store_customer\nUNION ALL\n"
    "SELECT 'duplicate', 'store_customer', 'email', CAST(coalesce(SUM(n), 0) AS BIGINT) FROM "
    "(SELECT COUNT(*) AS n FROM store_customer GROUP BY email HAVING COUNT(*) > 1)\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'orphan', '{c}', '{k}', COUNT(*) FILTER (WHERE x.{k} IS NOT NULL AND x.{k} NOT IN "
        f"(SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)) FROM {c} x"
        for c, k, p, pk in FOREIGN_KEYS
    )
)

INVOICE_CLEAN_LOAD_SQL = """
SELECT DISTINCT * FROM invoice
WHERE customer_id IN (SELECT customer_id FROM store_customer) AND invoice_date IS NOT NULL AND total IS NOT NULL
"""

INVOICE_LINE_CLEAN_LOAD_SQL = """
SELECT DISTINCT * FROM invoice_line
WHERE invoice_id IN (SELECT invoice_id FROM invoice) AND track_id IN (SELECT track_id FROM track)
  AND unit_price IS NOT NULL
"""
