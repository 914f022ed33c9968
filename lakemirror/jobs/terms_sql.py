"""Shared DuckDB SQL fragments and expression builders for the ``*_sql`` modules.

Those modules are reference implementations of the jobs. They favor clarity over speed and share no code with the
jobs, so the tests compare two independent implementations of the same rules.
"""

EXCLUDED_TABLE = "regexp_full_match(tbl, 'tmp_.*|.*_bak')"
EXCLUDED_DB = "regexp_full_match(db, 'scratch_.*')"
IN_SCOPE = f"not ({EXCLUDED_TABLE} or {EXCLUDED_DB})"
KNOWN_KIND = (
    "regexp_full_match(kind, '(create|drop|alter)_table|(add|drop|alter)_partition')"
)

ALL_EVENTS = "(select distinct on (seq) * from catalog_events)"
EVENTS = "(select distinct on (seq) * from catalog_events where ok)"
PENDING_EVENTS = f"""(
    select e.* from {EVENTS} e left join mirror_tables m using (db, tbl)
    where m.last_seq is null or e.seq > m.last_seq)"""
PARTITIONS = "(select distinct * from catalog_partitions)"
MIRROR_PARTITIONS = "(select distinct * from mirror_partitions)"
MIRROR_FILES = "(select distinct * from mirror_files)"
CURRENT_OBJECTS = """(
    select * from storage_objects
    qualify row_number() over (partition by path order by modified desc, size desc) = 1)"""
IS_DATA_FILE = "size > 0 and not regexp_matches(path, '(^|/)[_.][^/]*$')"
DATA_FILES = f"(select * from {CURRENT_OBJECTS} where {IS_DATA_FILE})"


def array_join(items: str, separator: str) -> str:
    return f"coalesce(array_to_string({items}, '{separator}'), '')"


def size(items: str) -> str:
    return f"coalesce(len({items}), 0)"


def names(columns: str) -> str:
    return f"coalesce(list_transform({columns}, lambda named: named.name), [])"


def columns_except(columns: str, excluded: str) -> str:
    return f"coalesce(list_filter({columns}, lambda kept: not list_contains({names(excluded)}, kept.name)), [])"


def file_format(table: str) -> str:
    return f"""(case when {table}.serde is not null then coalesce(
        nullif(regexp_extract(upper({table}.serde), 'CSV|JSON|AVRO|ORC|PARQUET|XML'), ''),
        case when {table}.input_format = 'org.apache.hadoop.mapred.TextInputFormat' then 'CSV' end) end)"""


def is_supported(table: str) -> str:
    codec = f"lower(coalesce({table}.props['parquet.compression'], 'none'))"
    return f"""({table}.location is not null and {file_format(table)} is not null
        and ({file_format(table)} != 'PARQUET' or {codec} in ('snappy', 'none', 'uncompressed')))"""


def is_under(base: str, path: str) -> str:
    return f"starts_with({path}, rtrim({base}, '/') || '/')"


def relative(base: str, location: str) -> str:
    return f"""(case when rtrim({location}, '/') = rtrim({base}, '/') then ''
        when {is_under(base, location)} then substr(rtrim({location}, '/'), length(rtrim({base}, '/')) + 2) end)"""


def parent_directory(path: str) -> str:
    return f"regexp_extract({path}, '(?s)^(.*)/', 1)"


def has_default_marker(values: str) -> str:
    return f"coalesce(list_contains(list_transform({values}, lambda v: upper(v)), '__HIVE_DEFAULT_PARTITION__'), false)"


def partition_error(partition: str, table: str) -> str:
    return f"""(case when {size(f"{partition}.vals")} != {size(f"{table}.partition_keys")} then 'value_count'
        when {has_default_marker(f"{partition}.vals")} then 'default_value'
        when {relative(f"{table}.location", f"{partition}.location")} is null then 'outside' end)"""


def is_valid_partition(partition: str, table: str) -> str:
    return f"({partition_error(partition, table)} is null)"


def upper(text: str) -> str:
    """Build an uppercase expression. The sharp s is expanded first because DuckDB's case mapping is one-to-one."""
    return f"upper(replace({text}, 'ß', 'ss'))"


def warehouse_url(location: str) -> str:
    return rf"""(case
        when regexp_matches({location}, '(?s)^s3.*:') then 's3' || substr({location}, strpos({location}, ':'))
        when regexp_matches({location}, '(?s)^gs.*:') then 'gcs' || substr({location}, strpos({location}, ':'))
        else regexp_replace({location}, '(?s)^wasb[^:]*://([^@]+)@([^.]+)\.([^/]+)(.*)$', 'azure://\2.\3/\1\4') end)"""


def namespace_route(db: str) -> str:
    return f"""(case when lower({db}) in (select lower(entry) from listed_namespaces) then 'listed'
        when '"' || lower({db}) || '"' in (select lower(entry) from listed_namespaces) then 'quoted'
        else 'default' end)"""


def target_namespace(db: str) -> str:
    return f"""(case {namespace_route(db)} when 'listed' then {db} when 'quoted' then '"' || {db} || '"' else 'public' end)"""


_NUMBER = r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"
_TYPE_PATTERNS = {
    "boolean": "(?i)(true|false)",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    "float": _NUMBER,
    "double": _NUMBER,
    "decimal": _NUMBER,
}


def parse_text_as(text: str, type_name: str) -> str:
    """Build an expression that casts ``text`` to ``type_name``, or yields null if it is not in that type's format."""
    pattern = _TYPE_PATTERNS.get(type_name.split("(")[0], r"[+-]?\d+")
    trimmed = f"trim({text}, ' ')"
    value = f"try_cast({trimmed} as {type_name})"
    conditions = [f"regexp_full_match({trimmed}, '{pattern}')"]
    if type_name in ("float", "double"):
        conditions.append(f"isfinite({value})")
    if type_name in ("date", "timestamp"):
        conditions.append(f"not starts_with({trimmed}, '0000')")
    return f"(case when {' and '.join(conditions)} then {value} end)"


def _escape(text: str) -> str:
    return array_join(
        rf"""list_transform(regexp_extract_all({text}, '(?s).'), lambda ch: case
            when ch in ('\', '"') then '\' || ch
            when unicode(ch) between 32 and 127 then ch
            when unicode(ch) in (8, 9, 10, 12, 13) then '\' || substr('btn fr', unicode(ch) - 7, 1)
            when unicode(ch) < 65536 then printf('\u%04X', unicode(ch))
            else printf('\u%04X\u%04X', 55232 + unicode(ch) // 1024, 56320 + unicode(ch) % 1024) end)""",
        "",
    )


def escape_identifier(name: str) -> str:
    return _escape(f"replace({name}, ' ', '')")


def string_literal(text: str) -> str:
    quotes_escaped = f"replace({text}, chr(39), repeat(chr(39), 2))"
    return f"(chr(39) || {_escape(quotes_escaped)} || chr(39))"


def json_objects(records: str) -> str:
    """Select records that are JSON objects. Other bodies are first replaced with ``{}`` to avoid parsing errors."""
    return f"""(select * replace (if(is_object, body, '{{}}') as body) from (
        select *, case when json_valid(body) then json_type(body) = 'OBJECT' else false end as is_object from {records})
        where is_object)"""


def json_string(path: str) -> str:
    return f"(case when json_type(body, '{path}') = 'VARCHAR' then json_extract_string(body, '{path}') end)"


def table_records(db: str, tbl: str) -> str:
    return f"(select * from file_records where db = '{db}' and tbl = '{tbl}' and body != '')"
