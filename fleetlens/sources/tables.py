"""Declared schemas of the fleet's operational tables and readers for them.

Tables are read with these schemas, never inferred, so a file whose types
drift fails loudly instead of silently changing a plan.  Only the columns a
job selects are read: Spark prunes the rest at the parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BooleanType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, T = StringType(), LongType(), IntegerType(), BooleanType(), TimestampNTZType()
LSN = DecimalType(25, 0)

BACKUP_SETS = _schema(
    ("backup_set_id", L), ("media_set_id", L), ("database_name", S), ("server_name", S), ("type", S),
    ("backup_start_date", T), ("backup_finish_date", T), ("first_lsn", LSN), ("last_lsn", LSN),
    ("database_backup_lsn", LSN), ("backup_size", L), ("is_copy_only", B), ("user_name", S),
)
BACKUP_MEDIA = _schema(
    ("media_set_id", L), ("family_sequence_number", I), ("physical_device_name", S), ("device_type", I),
)
DATABASE_FILES = _schema(
    ("database_id", L), ("database_name", S), ("server_name", S), ("file_id", I), ("logical_name", S),
    ("physical_name", S), ("type_desc", S), ("size_pages", L), ("state_desc", S),
)
COMMAND_LOG = _schema(
    ("id", L), ("database_name", S), ("server_name", S), ("schema_name", S), ("object_name", S),
    ("object_type", S), ("index_name", S), ("index_type", I), ("statistics_name", S),
    ("partition_number", I), ("extended_info", S), ("command", S), ("command_type", S),
    ("start_time", T), ("end_time", T), ("error_number", I), ("error_message", S),
)
OBJECT_STATS = _schema(
    ("database_name", S), ("database_id", L), ("server_name", S), ("object_id", L), ("schema_name", S),
    ("object_name", S), ("object_type_desc", S), ("index_id", I), ("index_type_desc", S),
    ("page_count", L), ("record_count", L), ("forwarded_record_count", L), ("collected_at", T),
)
SCHEDULE = _schema(
    ("schedule_id", L), ("schedule_name", S), ("enabled", B), ("freq_type", I), ("freq_interval", I),
    ("freq_subday_type", I), ("freq_subday_interval", I), ("freq_recurrence_factor", I),
    ("active_start_date", I), ("active_end_date", I), ("active_start_time", I), ("active_end_time", I),
)
JOBS = _schema(
    ("job_id", S), ("job_name", S), ("server_name", S), ("category", S), ("owner_login", S),
    ("enabled", B), ("date_created", T), ("schedules", ArrayType(SCHEDULE, True)),
)
JOB_HISTORY = _schema(
    ("instance_id", L), ("job_id", S), ("step_id", I), ("step_name", S), ("sql_message_id", I),
    ("sql_severity", I), ("message", S), ("run_status", I), ("run_date", I), ("run_time", I),
    ("run_duration", I), ("server", S), ("retries_attempted", I),
)
ERROR_LOG = _schema(
    ("event_id", L), ("logged_at", T), ("received_at", T), ("server_name", S), ("source", S),
    ("message_id", I), ("severity", I), ("state", I), ("args", ArrayType(S, True)), ("message_text", S),
)
MESSAGE_CATALOG = _schema(
    ("message_id", I), ("language_id", I), ("severity", I), ("is_event_logged", B), ("template", S),
)
NOTIFICATION = _schema(
    ("operator_name", S), ("notify_method", I), ("operator_enabled", B), ("email_address", S),
    ("pager_address", S), ("pager_days", I), ("pager_start_time", I), ("pager_end_time", I),
)
ALERT_RULES = _schema(
    ("alert_name", S), ("enabled", B), ("message_id", I), ("severity", I), ("database_name", S),
    ("event_keyword", S), ("delay_between_responses", I), ("include_event_description", I),
    ("notification_message", S), ("job_name", S), ("notifications", ArrayType(NOTIFICATION, True)),
)
PERF_COUNTERS = _schema(
    ("server_name", S), ("object_name", S), ("counter_name", S), ("instance_name", S), ("cntr_type", I),
    ("cntr_value", L), ("collection_date", T),
)
SESSION_SNAPSHOTS = _schema(
    ("collection_time", T), ("server_name", S), ("session_id", I), ("login_name", S), ("host_name", S),
    ("program_name", S), ("database_name", S), ("status", S), ("command", S), ("wait_type", S),
    ("wait_ms", L), ("cpu_ms", L), ("reads", L), ("writes", L), ("blocking_session_id", I),
    ("open_tran_count", I), ("sql_text", S),
)

SERVER_PRINCIPALS = _schema(("server_name", S), ("name", S), ("sid", S), ("type", S), ("is_disabled", B))
DIRECTORY_EXPORT = _schema(("sid", S), ("domain", S), ("account_name", S), ("is_deleted", B))
ROLE_MEMBERS = _schema(("server_name", S), ("database_name", S), ("role_name", S), ("member_name", S))
TABLE_GRANTS = _schema(
    ("server_name", S), ("database_name", S), ("schema_name", S), ("table_name", S), ("grantee", S), ("grantor", S),
    ("privilege", S), ("state", S),
)

SCHEMAS: dict[str, StructType] = {
    "backup_sets": BACKUP_SETS,
    "backup_media": BACKUP_MEDIA,
    "database_files": DATABASE_FILES,
    "command_log": COMMAND_LOG,
    "object_stats": OBJECT_STATS,
    "jobs": JOBS,
    "job_history": JOB_HISTORY,
    "error_log": ERROR_LOG,
    "message_catalog": MESSAGE_CATALOG,
    "alert_rules": ALERT_RULES,
    "perf_counters": PERF_COUNTERS,
    "session_snapshots": SESSION_SNAPSHOTS,
    "server_principals": SERVER_PRINCIPALS,
    "directory_export": DIRECTORY_EXPORT,
    "role_members": ROLE_MEMBERS,
    "table_grants": TABLE_GRANTS,
}


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because its path does not exist, not because it could not be read."""
    return error.getCondition() == "PATH_NOT_FOUND"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one operational table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).command_log``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
