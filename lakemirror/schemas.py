"""Explicit schemas for all data the library reads and writes. Schemas are never inferred."""

TABLE_KEY = ["db", "tbl"]
# Partitions are keyed by their values when added, and by their location when dropped.
PARTITION_KEY = [*TABLE_KEY, "vals"]
LOCATION_KEY = [*TABLE_KEY, "rel_location"]

DEFINITION_FIELDS = [
    "location",
    "input_format",
    "serde",
    "serde_params",
    "props",
    "cols",
    "partition_keys",
]

COLUMN_LIST = "array<struct<name string, type string>>"
BOUND_COLUMN_LIST = "array<struct<name string, type string, src_pos int>>"
PARTITION = "struct<vals array<string>, location string>"

_STORAGE = (
    "location string, input_format string, serde string, "
    "serde_params map<string,string>, props map<string,string>"
)
_DEFINITION = f"{_STORAGE}, cols {COLUMN_LIST}, partition_keys {COLUMN_LIST}"

# Source schemas: catalog export, change log and storage.
CATALOG_TABLES = (
    f"table_id bigint, db string, tbl string, {_DEFINITION}, created_at timestamp_ntz"
)
CATALOG_PARTITIONS = (
    "partition_id bigint, db string, tbl string, vals array<string>, location string, "
    "created_at timestamp_ntz"
)
CATALOG_EVENTS = (
    "seq bigint, event_time timestamp_ntz, received_at timestamp_ntz, kind string, ok boolean, "
    f"db string, tbl string, new_def struct<{_DEFINITION}>, "
    f"old_db string, old_tbl string, old_def struct<{_DEFINITION}>, "
    f"partition_list array<{PARTITION}>, old_partition {PARTITION}"
)
STORAGE_OBJECTS = "path string, size bigint, modified timestamp_ntz"
FILE_RECORDS = "path string, record_no bigint, db string, tbl string, body string"

# Warehouse schemas: databases with a dedicated namespace, and named storage roots.
LISTED_NAMESPACES = "entry string"
STORAGE_ROOTS = "root_id bigint, root_namespace string, root_name string, url string"

# Mirror schemas. In a mirror exported by another tool, the columns after a table's `last_seq` and after
# a partition's `rel_location` are absent and read as null.
MIRROR_ENTRY = (
    f"{_STORAGE}, cols {BOUND_COLUMN_LIST}, partition_keys {COLUMN_LIST}, shared_root string, last_seq bigint, "
    "target_namespace string, file_format string, root_name string, root_rel_path string, created_by string, "
    "is_replicated boolean"
)
MIRROR_TABLES = f"db string, tbl string, {MIRROR_ENTRY}"
MIRROR_PARTITIONS = "db string, tbl string, vals array<string>, rel_location string, seq bigint, partition_id bigint"
MIRROR_FILES = "db string, tbl string, rel_location string, path string, size bigint, modified timestamp_ntz"
MIRROR_ROOTS = "db string, tbl string, target_namespace string, root_name string, url string, created_by string"
# Deferred changes to partitions and files; see lakemirror.operators.deferred.
PARTITION_MARKERS = "db string, tbl string, vals array<string>, rel_location string, seq bigint, pos int"
LISTINGS = f"{MIRROR_FILES}, batch bigint"
# Per-table high-water mark: replication can skip events up to and including it. Later events may arrive out of order.
BASELINE = "db string, tbl string, last_seq bigint"

# Rejected records with their reason. Each is a table, an event (`seq`), or one partition (`pos` or `partition_id`).
REJECTION_TYPES = {
    "db": "string",
    "tbl": "string",
    "reason": "string",
    "seq": "bigint",
    "kind": "string",
    "pos": "int",
    "partition_id": "bigint",
    "vals": "array<string>",
    "location": "string",
}
REJECTIONS = ", ".join(
    f"{name} {data_type}" for name, data_type in REJECTION_TYPES.items()
)
