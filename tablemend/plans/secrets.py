"""Versioned, encrypted private keys: store, retrieve, rotate and report.

``secret_version`` is an append-only history ``(key_id, version, payload, state,
keyring_name, created_at)``. Storing a batch of uploads encrypts each private key
under its ``key_id``'s key from ``crypto_key`` and appends it as the key's next
versions; existing versions are never renumbered. Reading takes the highest
version per key and decrypts it. A rotation seals a key's latest secret under
fresh material; a record of which material starts at which version keeps every
version readable. Every per-key step is an aggregation
(``max(struct(...))``, combined map-side) or a skew-safe numbering, never a
collect of one key's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemend.functions.crypto import decrypt_text, encrypt_text, new_key_material, with_key
from tablemend.functions.values import whole_seconds_between
from tablemend.operators.latest import latest_per_key
from tablemend.operators.numbering import number_within_key
from tablemend.sources.sinks import append_table, new_work_dir, overwrite_table
from tablemend.sources.tables import read_named

SECRET_COLUMNS = ["key_id", "version", "payload", "state", "keyring_name", "created_at"]
#: Order in which one key's uploads become versions.
UPLOAD_ORDER = ["requested_at", "private_key", "keyring_name"]
ENABLED = "ENABLED"


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "secret_version")


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "key_upload", ["key_id", "keyring_name", "private_key", "requested_at"])


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "crypto_key")


# ---------------------------------------------------------------- reading the history

LATEST_VERSION_SQL = """
SELECT DISTINCT * FROM secret_version
QUALIFY version = max(version) OVER (PARTITION BY key_id)
"""
LATEST_ENABLED_VERSION_SQL = """
SELECT DISTINCT * FROM secret_version WHERE state = 'ENABLED'
QUALIFY version = max(version) OVER (PARTITION BY key_id)
"""


def latest_versions(history: DataFrame) -> DataFrame:
    """The highest version of each key, all six columns from that row."""
    return latest_per_key(history, ["key_id"], ["version"], SECRET_COLUMNS[1:]).select(*SECRET_COLUMNS)


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each key's secret, whatever its state."""
    return latest_versions(_history(spark, data_dir))


def latest_enabled_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest ENABLED version of each key; keys without one are absent. The state filter reaches the scan."""
    return latest_versions(_history(spark, data_dir).filter(F.col("state") == ENABLED))


DEDUPE_HISTORY_SQL = "SELECT DISTINCT * FROM secret_version"


def dedupe_secret_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored version once: repeats share ``(key_id, version)`` and are identical."""
    return _history(spark, data_dir).dropDuplicates(["key_id", "version"]).select(*SECRET_COLUMNS)


KEY_INVENTORY_SQL = """
WITH h AS (SELECT DISTINCT key_id, version, state, created_at FROM secret_version),
a AS (SELECT key_id, count(*) AS n_versions, count(*) FILTER (WHERE state = 'ENABLED') AS n_enabled,
             min(version) AS min_version, max(version) AS max_version,
             min(created_at) AS first_created, max(created_at) AS last_created FROM h GROUP BY key_id)
SELECT k.key_id, k.keyring_name, coalesce(a.n_versions, 0) AS n_versions, coalesce(a.n_enabled, 0) AS n_enabled,
       a.min_version, a.max_version, a.first_created, a.last_created
FROM crypto_key k LEFT JOIN a ON k.key_id = a.key_id
"""


def key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crypto key: stored versions, enabled versions, first and last version and creation times."""
    h = _history(spark, data_dir).select("key_id", "version", "state", "created_at").dropDuplicates(["key_id", "version"])
    per_key = h.groupBy("key_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(F.col("state") == ENABLED).alias("n_enabled"),
        F.min("version").alias("min_version"),
        F.max("version").alias("max_version"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )
    return (
        _keys(spark, data_dir)
        .select("key_id", "keyring_name")
        .join(per_key, "key_id", "left")
        .select(
            "key_id",
            "keyring_name",
            F.coalesce("n_versions", F.lit(0)).alias("n_versions"),
            F.coalesce("n_enabled", F.lit(0)).alias("n_enabled"),
            "min_version",
            "max_version",
            "first_created",
            "last_created",
        )
    )


KEYRING_SUMMARY_SQL = """
WITH nk AS (SELECT keyring_name, count(*) AS n_keys FROM crypto_key GROUP BY 1),
nv AS (SELECT k.keyring_name, count(*) AS n_versions
       FROM (SELECT DISTINCT key_id, version FROM secret_version) v JOIN crypto_key k ON v.key_id = k.key_id
       GROUP BY 1)
SELECT r.keyring_name, r.project_id, r.location, coalesce(nk.n_keys, 0) AS n_keys,
       coalesce(nv.n_versions, 0) AS n_versions
FROM keyring r LEFT JOIN nk ON r.keyring_name = nk.keyring_name LEFT JOIN nv ON r.keyring_name = nv.keyring_name
"""


def keyring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyring: project, location, keys in it and distinct secret versions stored under those keys.

    The history is reduced to a version count per key before it meets the key table.
    """
    keys = _keys(spark, data_dir).select("key_id", "keyring_name")
    versions_per_key = (
        _history(spark, data_dir).select("key_id", "version").distinct().groupBy("key_id").agg(F.count(F.lit(1)).alias("nv"))
    )
    n_keys = keys.groupBy("keyring_name").agg(F.count(F.lit(1)).alias("n_keys"))
    n_versions = versions_per_key.join(keys, "key_id").groupBy("keyring_name").agg(F.sum("nv").alias("n_versions"))
    return (
        read_named(spark, data_dir, "keyring", ["keyring_name", "project_id", "location"])
        .join(n_keys, "keyring_name", "left")
        .join(n_versions, "keyring_name", "left")
        .select(
            "keyring_name",
            "project_id",
            "location",
            F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
            F.coalesce("n_versions", F.lit(0)).cast("bigint").alias("n_versions"),
        )
    )


#: Default time at which rotation is checked.
ROTATION_AS_OF = "2026-07-01 00:00:00"

KEYS_DUE_SQL = """
WITH last AS (SELECT key_id, max(created_at) AS last_created FROM secret_version GROUP BY key_id)
SELECT k.key_id, l.last_created,
       CAST(floor(date_diff('microsecond', l.last_created, TIMESTAMP '2026-07-01 00:00:00') / 1000000) AS BIGINT) AS age_s,
       k.rotation_period_s
FROM crypto_key k LEFT JOIN last l ON k.key_id = l.key_id
WHERE l.last_created IS NULL
   OR floor(date_diff('microsecond', l.last_created, TIMESTAMP '2026-07-01 00:00:00') / 1000000) > k.rotation_period_s
"""


def keys_due_for_rotation(spark: SparkSession, data_dir: str, as_of: str = ROTATION_AS_OF) -> DataFrame:
    """Keys with no stored version, or whose newest version is older than the key's rotation period at ``as_of``."""
    last = _history(spark, data_dir).groupBy("key_id").agg(F.max("created_at").alias("last_created"))
    at = F.lit(as_of).cast("timestamp_ntz")
    age = whole_seconds_between(F.col("last_created"), at)
    return (
        _keys(spark, data_dir)
        .select("key_id", "rotation_period_s")
        .join(last, "key_id", "left")
        .select("key_id", "last_created", age.alias("age_s"), "rotation_period_s")
        .filter(F.col("last_created").isNull() | (F.col("age_s") > F.col("rotation_period_s")))
    )


VERSION_GAPS_SQL = """
WITH v AS (SELECT DISTINCT key_id, version FROM secret_version),
m AS (SELECT key_id, max(version) AS max_version FROM v GROUP BY key_id),
missing AS (
    SELECT m.key_id, g.missing FROM m, generate_series(1, m.max_version) AS g(missing)
    WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.key_id = m.key_id AND v.version = g.missing)
)
SELECT m.key_id, m.max_version, CAST(count(*) AS INTEGER) AS n_missing, list(x.missing ORDER BY x.missing) AS missing
FROM m JOIN missing x ON m.key_id = x.key_id
GROUP BY m.key_id, m.max_version
"""


def version_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose versions are not contiguous from 1, with the sorted list of missing versions.

    The missing versions below a present version ``v`` of rank ``r`` number
    ``v - r``; pairing each version with the one ranked just before it (an
    equi-join on ``(key_id, rank)``, which spreads a key over many tasks) yields
    each gap, which is then expanded.
    """
    versions = _history(spark, data_dir).select("key_id", "version").distinct()
    ranked = number_within_key(versions, ["key_id"], ["version"], "rank")
    previous = ranked.select("key_id", (F.col("rank") + 1).alias("rank"), F.col("version").alias("prev"))
    gaps = (
        ranked.join(previous, ["key_id", "rank"], "left")
        .withColumn("prev", F.coalesce("prev", F.lit(0).cast("bigint")))
        .filter(F.col("version") - F.col("prev") > 1)
        .select("key_id", F.explode(F.sequence(F.col("prev") + 1, F.col("version") - 1)).alias("missing"))
    )
    top = versions.groupBy("key_id").agg(F.max("version").alias("max_version"))
    per_key = gaps.groupBy("key_id").agg(F.sort_array(F.collect_list("missing")).alias("missing"))
    return top.join(per_key, "key_id").select(
        "key_id", "max_version", F.size("missing").cast("int").alias("n_missing"), "missing"
    )


# ---------------------------------------------------------------- appending versions

APPEND_VERSION_SQL = """
WITH m AS (SELECT key_id, max(version) AS m FROM secret_version GROUP BY key_id)
SELECT key_id, version, payload, state, keyring_name, created_at FROM secret_version
UNION ALL
SELECT u.key_id,
       coalesce(m.m, 0) + row_number() OVER (PARTITION BY u.key_id
           ORDER BY u.requested_at, u.private_key NULLS FIRST, u.keyring_name) AS version,
       u.private_key AS payload, 'ENABLED' AS state, u.keyring_name, u.requested_at AS created_at
FROM key_upload u LEFT JOIN m ON u.key_id = m.key_id
"""


def next_versions(history: DataFrame, batch: DataFrame, order_by: list) -> DataFrame:
    """``batch`` with column ``version``: per key, the highest stored version plus 1, 2, ... in ``order_by`` order."""
    top = history.groupBy("key_id").agg(F.max("version").alias("__top"))
    numbered = number_within_key(batch, ["key_id"], order_by, "__n")
    return (
        numbered.join(top, "key_id", "left")
        .withColumn("version", F.coalesce(F.col("__top"), F.lit(0)) + F.col("__n"))
        .drop("__top", "__n")
    )


def append_versions(history: DataFrame, uploads: DataFrame) -> DataFrame:
    """The history unchanged plus one ENABLED version per upload, payload as given (may be NULL)."""
    order = ["requested_at", F.col("private_key").asc_nulls_first(), F.col("keyring_name").asc_nulls_first()]
    new = next_versions(history, uploads, order).select(
        "key_id",
        "version",
        F.col("private_key").alias("payload"),
        F.lit(ENABLED).alias("state"),
        "keyring_name",
        F.col("requested_at").alias("created_at"),
    )
    return history.select(*SECRET_COLUMNS).unionByName(new)


def append_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every upload to its key's history as the next version, starting histories where none exist."""
    return append_versions(_history(spark, data_dir), _uploads(spark, data_dir))


# ---------------------------------------------------------------- encrypted store and fetch


def encrypt_uploads(history: DataFrame, uploads: DataFrame, keys: DataFrame) -> DataFrame:
    """New secret rows for uploads with a private key: encrypted payload, next version, the key's keyring.

    Fails the job if an upload's ``key_id`` has no key.
    """
    present = uploads.filter(F.col("private_key").isNotNull())
    order = ["requested_at", F.col("private_key").asc_nulls_first(), F.col("keyring_name").asc_nulls_first()]
    numbered = next_versions(history, present, order)
    key_table = keys.select("key_id", F.col("keyring_name").alias("__key_ring"), "key_material")
    joined = numbered.join(key_table, "key_id", "left")
    return joined.select(
        "key_id",
        "version",
        encrypt_text(F.col("private_key"), F.col("key_material")).alias("payload"),
        F.lit(ENABLED).alias("state"),
        F.col("__key_ring").alias("keyring_name"),
        F.col("requested_at").alias("created_at"),
    )


def store_uploads(
    spark: SparkSession,
    history_table: str,
    uploads: DataFrame,
    keys: DataFrame,
    quarantine_table: str,
) -> DataFrame:
    """Encrypt ``uploads`` and append them to the history table at ``history_table``.

    Uploads without a private key go to ``quarantine_table``. The encrypted batch
    is written once to a staging folder and appended from there, so a retried
    task can never append a second, differently encrypted copy. Returns the
    appended rows as written.
    """
    history = spark.read.parquet(history_table)
    overwrite_table(uploads.filter(F.col("private_key").isNull()).withColumn("reason", F.lit("null_private_key")), quarantine_table)
    batch_dir = new_work_dir(spark, "secret_batch")
    overwrite_table(encrypt_uploads(history, uploads, keys), batch_dir)
    batch = spark.read.parquet(batch_dir)
    append_table(batch, history_table)
    return spark.read.parquet(batch_dir).select(*SECRET_COLUMNS)


def copy_history(spark: SparkSession, data_dir: str) -> str:
    """A writable copy of the stored history, in a fresh folder under the shared folder."""
    table = new_work_dir(spark, "secret_version")
    overwrite_table(_history(spark, data_dir), table)
    return table


def store_private_keys(
    spark: SparkSession, data_dir: str, history_table: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Encrypt each uploaded private key under its key's material and append it as that key's next version.

    Without ``history_table`` a fresh copy of the stored history is made and
    appended to, so the source stays untouched. Uploads without a private key go to
    the folder ``quarantine``, by default a fresh one. Returns the appended rows.
    """
    history_table = history_table or copy_history(spark, data_dir)
    return store_uploads(
        spark,
        history_table,
        _uploads(spark, data_dir),
        _keys(spark, data_dir),
        quarantine or new_work_dir(spark, "upload_quarantine"),
    )


def fetch_latest_plaintext(history: DataFrame, uploads: DataFrame, keys: DataFrame) -> DataFrame:
    """For each key with an upload carrying a private key: its highest version, decrypted.

    A missing key, a wrong key or an altered payload fails the job.
    """
    wanted = uploads.filter(F.col("private_key").isNotNull()).select("key_id").distinct()
    latest = latest_per_key(history.join(wanted, "key_id", "left_semi"), ["key_id"], ["version"], ["version", "payload"])
    return with_key(latest, keys).select(
        "key_id", "version", decrypt_text(F.col("payload"), F.col("key_material")).alias("private_key")
    )


def decrypt_uploads(encrypted: DataFrame, keys: DataFrame, column: str = "private_key") -> DataFrame:
    """Decrypt ``column`` of ``encrypted`` under each row's ``key_id`` key."""
    return with_key(encrypted, keys).select("key_id", decrypt_text(F.col(column), F.col("key_material")).alias(column))


def encrypt_column_by_key(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Encrypt ``column`` of ``df`` under each row's ``key_id`` key, keeping the other columns."""
    joined = with_key(df, keys)
    return joined.select(
        *[F.col(c) for c in df.columns if c != column],
        encrypt_text(F.col(column), F.col("key_material")).alias(column),
    ).select(*df.columns)


#: Each row is one key's material and the first version that it seals.
KEY_RECORD_COLUMNS = ["key_id", "keyring_name", "from_version", "key_material"]


def start_key_record(history: DataFrame, keys: DataFrame, key_record: str) -> None:
    """Begin the record of key material at ``key_record``: ``keys`` seal whatever comes after ``history``."""
    top = history.groupBy("key_id").agg(F.max("version").alias("__top"))
    first = keys.join(top, "key_id", "left").withColumn("from_version", F.coalesce("__top", F.lit(0)) + 1)
    overwrite_table(first.select(*KEY_RECORD_COLUMNS), key_record)


def current_keys(key_record: DataFrame) -> DataFrame:
    """The newest material of each key, for storing and for reading latest versions."""
    return latest_per_key(key_record, ["key_id"], ["from_version"], ["keyring_name", "key_material"])


def rotate_latest(latest: DataFrame, keys: DataFrame, new_keys: DataFrame) -> DataFrame:
    """New versions: the ``latest`` secrets decrypted under ``keys`` and encrypted under ``new_keys``.

    ``new_keys`` must already be written (random material must not be recomputed).
    A failed decryption fails the job.
    """
    current = keys.select("key_id", F.col("keyring_name").alias("__ring"), F.col("key_material").alias("__old"))
    fresh = new_keys.select("key_id", F.col("key_material").alias("__new"))
    plain = decrypt_text(F.col("payload"), F.col("__old"))
    return latest.join(current, "key_id", "left").join(fresh, "key_id", "left").select(
        "key_id",
        (F.col("version") + 1).alias("version"),
        encrypt_text(plain, F.col("__new")).alias("payload"),
        F.lit(ENABLED).alias("state"),
        F.col("__ring").alias("keyring_name"),
        F.localtimestamp().alias("created_at"),
    )


def rotate_secrets(spark: SparkSession, history_table: str, key_record: str, key_ids: DataFrame) -> DataFrame:
    """Rotate the keys in ``key_ids``: record fresh material, append their latest secrets sealed under it.

    New material is appended to ``key_record`` with the version it starts at
    before anything is sealed under it, and older material stays for older
    versions. A rotation that was cut short is resumed with the material it had
    recorded. Returns the appended rows as written.
    """
    history = spark.read.parquet(history_table).join(key_ids, "key_id", "left_semi")
    latest = latest_per_key(history, ["key_id"], ["version"], ["version", "payload"])
    starts = latest.select("key_id", (F.col("version") + 1).alias("from_version"))
    recorded = spark.read.parquet(key_record)
    rings = current_keys(recorded).select("key_id", "keyring_name")
    lacking = starts.join(recorded, ["key_id", "from_version"], "left_anti").join(rings, "key_id", "left")
    fresh_dir = new_work_dir(spark, "new_keys")
    overwrite_table(new_key_material(lacking).select(*KEY_RECORD_COLUMNS), fresh_dir)
    append_table(spark.read.parquet(fresh_dir), key_record)

    recorded = spark.read.parquet(key_record)
    new_keys = recorded.join(starts, ["key_id", "from_version"], "left_semi")
    old_keys = current_keys(recorded.join(starts, ["key_id", "from_version"], "left_anti"))
    batch_dir = new_work_dir(spark, "rotation_batch")
    overwrite_table(rotate_latest(latest, old_keys, new_keys), batch_dir)
    append_table(spark.read.parquet(batch_dir), history_table)
    return spark.read.parquet(batch_dir).select(*SECRET_COLUMNS)


def read_versions(history: DataFrame, key_record: DataFrame, key_ids: DataFrame) -> DataFrame:
    """(key_id, version, private_key): every version of ``key_ids`` since their record began, decrypted.

    Each version is opened with the material that was current when it was sealed.
    Older versions were sealed elsewhere and are left out. Missing or wrong
    material, or an altered payload, fails the job.
    """
    by_start = Window.partitionBy("key_id").orderBy("from_version")
    spans = key_record.select(
        "key_id", "key_material", "from_version", F.lead("from_version").over(by_start).alias("__until")
    )
    begun = key_record.groupBy("key_id").agg(F.min("from_version").alias("__begun"))
    own = (
        history.join(key_ids, "key_id", "left_semi")
        .join(begun, "key_id", "left")
        .filter(F.col("__begun").isNull() | (F.col("version") >= F.col("__begun")))
        .select("key_id", "version", "payload")
    )
    is_sealed_by = (
        (own["key_id"] == spans["key_id"])
        & (own["version"] >= spans["from_version"])
        & (spans["__until"].isNull() | (own["version"] < spans["__until"]))
    )
    return own.join(spans, is_sealed_by, "left").select(
        own["key_id"], "version", decrypt_text(F.col("payload"), F.col("key_material")).alias("private_key")
    )


def encrypt_upload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload with its private key encrypted under its ``key_id``'s key; NULL stays NULL."""
    return encrypt_column_by_key(_uploads(spark, data_dir), _keys(spark, data_dir), "private_key")


VALIDATE_UPLOADS_SQL = """
SELECT u.key_id, u.keyring_name, u.requested_at,
       CASE WHEN k.key_id IS NULL THEN 'no_key'
            WHEN u.private_key IS NULL THEN 'null_key_text'
            WHEN u.private_key = '' THEN 'empty_key_text'
            WHEN u.keyring_name IS DISTINCT FROM k.keyring_name THEN 'keyring_mismatch'
            ELSE 'ok' END AS problem
FROM key_upload u LEFT JOIN crypto_key k ON u.key_id = k.key_id
"""


def check_uploads(uploads: DataFrame, keys: DataFrame) -> DataFrame:
    """Each upload with its first problem: ``no_key``, ``null_key_text``, ``empty_key_text``,
    ``keyring_mismatch`` or ``ok``. Text compares exactly."""
    known = keys.select("key_id", F.col("keyring_name").alias("__key_ring"), F.lit(True).alias("__known"))
    problem = (
        F.when(F.col("__known").isNull(), F.lit("no_key"))
        .when(F.col("private_key").isNull(), F.lit("null_key_text"))
        .when(F.col("private_key") == "", F.lit("empty_key_text"))
        .when(~F.col("keyring_name").eqNullSafe(F.col("__key_ring")), F.lit("keyring_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return uploads.join(known, "key_id", "left").select("key_id", "keyring_name", "requested_at", problem.alias("problem"))


def validate_key_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every upload before it is stored: key known, plaintext present and non-empty, keyring consistent."""
    return check_uploads(_uploads(spark, data_dir), _keys(spark, data_dir))
