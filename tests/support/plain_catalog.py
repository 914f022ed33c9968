"""An in-memory reference mirror that applies events sequentially, used to verify the set-based operators."""

from tests.support.rows import TEXT_INPUT_FORMAT


def file_format(definition):
    if definition is None or definition["serde"] is None:
        return None
    serde = definition["serde"].upper()
    formats = [
        name
        for name in ("CSV", "JSON", "AVRO", "ORC", "PARQUET", "XML")
        if name in serde
    ]
    return min(
        formats,
        key=serde.index,
        default="CSV" if definition["input_format"] == TEXT_INPUT_FORMAT else None,
    )


def is_supported(definition):
    if file_format(definition) is None or definition["location"] is None:
        return False
    codec = (definition["props"] or {}).get("parquet.compression", "none").lower()
    return file_format(definition) != "PARQUET" or codec in (
        "snappy",
        "none",
        "uncompressed",
    )


def is_excluded(row):
    return (
        row["tbl"].startswith("tmp_")
        or row["tbl"].endswith("_bak")
        or row["db"].startswith("scratch_")
    )


def relative(base, location):
    if base is None or location is None:
        return None
    base = base.rstrip("/").split("/")
    location = location.rstrip("/").split("/")
    return "/".join(location[len(base) :]) if location[: len(base)] == base else None


def is_valid(partition, definition):
    vals = partition["vals"] or []
    return (
        len(vals) == len(definition["partition_keys"] or [])
        and "__hive_default_partition__" not in [value.lower() for value in vals]
        and relative(definition["location"], partition["location"]) is not None
    )


def get_ordered_handled_events(events):
    events_by_seq = {
        event["seq"]: event
        for event in events
        if event["ok"] and not is_excluded(event)
    }
    return [events_by_seq[seq] for seq in sorted(events_by_seq)]


def get_listed_partitions(event):
    if event["kind"] == "alter_partition":
        return [event["old_partition"]] if event["old_partition"] else []
    return event["partition_list"] or []


def _bind_columns(columns, start_pos=1):
    return [
        (col["name"], col["type"], i)
        for i, col in enumerate(columns or [], start=start_pos)
    ]


class ReferenceMirror:
    """``tables`` maps (db, tbl) to (location, columns); ``partitions`` holds (db, tbl, vals, location, seq)."""

    def __init__(self, tables=(), partitions=()):
        self.last_seq = {(row["db"], row["tbl"]): row["last_seq"] for row in tables}
        self.tables = {
            (row["db"], row["tbl"]): (
                row["location"],
                [tuple(col.values()) for col in row["cols"]],
            )
            for row in tables
        }
        self.partitions = {
            (row["db"], row["tbl"], tuple(row["vals"]), row["rel_location"], None)
            for row in partitions
        }

    def replay(self, events):
        for event in get_ordered_handled_events(events):
            table_key = event["db"], event["tbl"]
            if (
                self.last_seq.get(table_key) is None
                or event["seq"] > self.last_seq[table_key]
            ):
                self._apply(table_key, event["kind"], event["new_def"], event)
        return self

    def table_rows(self):
        return [(*table_key, *entry) for table_key, entry in self.tables.items()]

    def _apply(self, table_key, kind, definition, event):
        if kind == "drop_table" or (
            kind == "create_table" and is_supported(definition)
        ):
            self.tables.pop(table_key, None)
            self.partitions = {row for row in self.partitions if row[:2] != table_key}
        if kind in (
            "create_table",
            "add_partition",
            "alter_partition",
        ) and is_supported(definition):
            self.tables.setdefault(
                table_key, (definition["location"], _bind_columns(definition["cols"]))
            )
        if (
            kind == "alter_table"
            and event["old_db"] is not None
            and event["old_tbl"] == event["tbl"]
        ):
            self._alter((event["old_db"], event["tbl"]), event["old_def"], definition)
        for partition in get_listed_partitions(event):
            rel_path = relative(definition["location"], partition["location"])
            key = (*table_key, tuple(partition["vals"] or []))
            if kind == "drop_partition":
                self.partitions = {
                    row
                    for row in self.partitions
                    if (*row[:2], row[3]) != (*table_key, rel_path)
                }
            elif (
                kind.endswith("_partition")
                and is_supported(definition)
                and is_valid(partition, definition)
            ):
                self.partitions = {row for row in self.partitions if row[:3] != key} | {
                    (*key, rel_path, event["seq"])
                }

    def _alter(self, table_key, old_def, new_def):
        if not is_supported(old_def):
            return
        location, cols = self.tables.get(
            table_key, (old_def["location"], _bind_columns(old_def["cols"]))
        )
        old_names, new_names = (
            {col["name"] for col in definition["cols"] or []}
            for definition in (old_def, new_def)
        )
        added_cols = [
            col for col in new_def["cols"] or [] if col["name"] not in old_names
        ]
        merged_cols = {
            col[0]: col for col in cols if col[0] not in old_names - new_names
        }
        for col in _bind_columns(
            added_cols, len(old_names) + 1 if old_names <= new_names else 1
        ):
            merged_cols.setdefault(col[0], col)
        self.tables[table_key] = location, list(merged_cols.values())
