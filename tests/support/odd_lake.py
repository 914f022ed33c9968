"""Generate a small, random data lake full of edge cases.

All data is synthetic, including the corrupt records. Names and paths are sampled from small pools so that
they repeat, nest and collide. The data is skewed: one table gets a third of all partitions and events.
"""

import random
from datetime import datetime, timedelta

from tests.support.rows import TEXT_INPUT_FORMAT, write_export

DATABASES = ["sales", "Sales", "field ops", "scratch_1", "scratchpad", "études"]
TABLES = [
    "t",
    "T",
    "t 1",
    "t1",
    "tmp_a",
    "TMP_a",
    "a_bak",
    "it's",
    "größe",
    'q"\\',
    "😀",
    "u",
    "v",
    "w",
]
STORES = [
    "s3a://b",
    "s3a://b",
    "s3a://b",
    "gs://g",
    "wasbs://c@h.example",
    "wasb:///d",
    "hdfs://n:1",
    "/mnt",
]
SEGMENTS = [
    "b=1",
    "b=10",
    "b=1",
    "x",
    "x y",
    "é",
    "*",
    "%3A",
    "_tmp",
    "o'c",
    "[1]",
    "..",
    "",
]
FILE_NAMES = ["f1", "f2", "f3", "_SUCCESS", ".f1.crc", ""]
VALUES = [
    "1",
    "1",
    "2",
    "01",
    " 7 ",
    "300",
    "",
    "a/b",
    "it's",
    "2025-01-01",
    "2025-02-30",
    "TRUE",
    "ü\t",
]
MARKERS = [
    "__HIVE_DEFAULT_PARTITION__",
    "__hive_default_partition__",
    " __HIVE_DEFAULT_PARTITION__",
]
COLUMN_NAMES = ["a", "A", "b", "c", "d", "e f", "g.h", "userId", "ñ"]
TYPES = [
    *(
        "int",
        "INT",
        "integer",
        "tinyint",
        "smallint",
        "bigint",
        "float",
        "double",
        "Double Precision",
    ),
    *(
        "boolean",
        "date",
        "timestamp",
        "string",
        "binary",
        "char(2)",
        "varchar(3)",
        "varchar",
        " int",
    ),
    *(
        "decimal",
        "numeric",
        "decimal(4,2)",
        "DECIMAL( 3 , 3 )",
        "numeric(4,2)",
        "array<int>",
        "serial",
    ),
]
SERDES = (
    ["x.PlainSerDe"] * 5
    + ["x.JsonSerDe"] * 3
    + ["x.OpenCsvSerde", "x.ParquetSerDe", "x.force.AvroSerDe", None]
)
DIALECTS = [
    *(
        {},
        None,
        {"field.delim": "|"},
        {"field.delim": "||"},
        {"field.delim": "", "separatorChar": "|"},
    ),
    *(
        {"escape.delim": "\\"},
        {"field.delim": "|", "escape.delim": "^", "line.delim": "\r\n"},
        {"quoteChar": '"'},
    ),
    *(
        {"separatorChar": ",", "quoteChar": '"', "escapeChar": "\\"},
        {"quoteChar": '"', "escapeChar": '"'},
    ),
    {"field.delim": "]", "quoteChar": "-", "escapeChar": "e"},
]
PROPERTIES = [
    {},
    None,
    *({"parquet.compression": codec} for codec in ("Snappy", "NONE", "", "gzip")),
]
FIELD_TEXTS = [
    *(
        "",
        " ",
        "1",
        " +1 ",
        "-0",
        "127",
        "128",
        "-32769",
        "2147483648",
        "9223372036854775808",
        "1\t",
        "٣",
        "1_0",
    ),
    *(
        "1.5",
        "1.",
        ".5",
        "99.994",
        "99.995",
        "-99.995",
        "0.9995",
        "9.9995e1",
        "1e2",
        "1E-2",
        "0e50",
        "1e39",
        "1e400",
    ),
    *(
        "9999999999.5",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "true",
        "FALSE",
        "t",
        "\\N",
        "abc",
        "größe",
        "😀😀",
    ),
    *(
        "2024-02-29",
        "2025-02-29",
        "2025-1-1",
        "2025",
        "0000-01-01",
        "2025-03-09 02:30:00",
        "2025-01-01T00:00:00",
    ),
    *(
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:00.123456",
        "2025-01-01 00:00:00.1234567",
        "1\n",
        "\ufeff1",
    ),
    *(
        '"a,b"',
        '""',
        '"a\\"b"',
        '"a\\\\"',
        '"a\\nb"',
        '"a\nb"',
        'a"b',
        '"a""b"',
        '"open',
    ),
    *('a\\"b', "a\\|b", "a^|b", "a\\"),
]
JSON_VALUES = [
    "1",
    "-7",
    "null",
    "true",
    '""',
    '" 12 "',
    '"x\\u00e9\\n"',
    '"null"',
    "[]",
    '["p",1]',
    "[2]",
    "{}",
]
WRITTEN_JSON_VALUES = [
    "1.50",
    "1E3",
    "[1, 2.0]",
    '{"k" : "}\\""}',
    "[" * 12 + " 1.0" + "]" * 12,
]
BROKEN_JSON = [
    "",
    "log rotated",
    "[1]",
    "7",
    '{"a":1',
    '{"a":1} x',
    '{"a":1}{"a":2}',
    "{'a':1}",
    '{"a":01}',
]
XML_TEXTS = [
    "7",
    " 7\n",
    "",
    "2025-01-31",
    "1.005",
    "a &amp; b",
    "&#252;",
    "<![CDATA[ <x> ]]>",
    "1<!-- -->2",
    "&bad;",
]
KINDS = (
    ["add_partition"] * 6
    + ["alter_table"] * 5
    + ["alter_partition", "drop_partition"] * 3
)
KINDS += ["create_table", "drop_table", "insert"]

# Daylight saving time starts in New York on this date, skipping an hour.
START = datetime(2025, 3, 9)


class _LakeGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        candidate_names = [(db, tbl) for db in DATABASES for tbl in TABLES]
        self.names = [("web", "app_logs"), *self.random.sample(candidate_names, 60)]
        self.definitions = {}
        for name in self.names:
            self.definitions[name] = self.definition()
        keys = [{"name": "dt", "type": "date"}]
        self.definitions[self.names[0]] |= {
            "location": "s3a://b/logs",
            "serde": "JsonSerDe",
            "partition_keys": keys,
        }

    def chance(self, probability):
        return self.random.random() < probability

    def some(self, choices, max_count):
        return [self.pick(choices) for _ in range(self.random.randint(0, max_count))]

    def name(self):
        return self.names[0] if self.chance(1 / 3) else self.pick(self.names)

    def time(self):
        return START + timedelta(
            minutes=15 * self.random.randrange(400), microseconds=self.pick([0, 0, 1])
        )

    def repeated(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def columns(self, column_counts):
        names = self.random.sample(COLUMN_NAMES, self.pick(column_counts))
        return [{"name": name, "type": self.pick(TYPES)} for name in names]

    def relative(self):
        return "/".join(
            self.pick(SEGMENTS) for _ in range(self.pick([1, 1, 2, 3]))
        ).rstrip("/")

    def place(self, base):
        if base is None or self.chance(0.04):
            base = self.pick([self.pick(STORES) + "/elsewhere", f"{base}_old"])
        return f"{base.rstrip('/')}/{self.relative()}" + self.pick(
            ["", "", "", "/", "//"]
        )

    def definition(self):
        location = f"{self.pick(STORES)}/wh/{self.random.randrange(200)}" + self.pick(
            ["", "", "/"]
        )
        if self.definitions and self.chance(0.15):
            shared_location = self.pick(list(self.definitions.values()))["location"]
            location = self.pick([shared_location, self.place(shared_location)])
        return {
            "location": None if self.chance(0.04) else location,
            "input_format": self.pick([TEXT_INPUT_FORMAT] * 8 + ["x.BlockInput", None]),
            "serde": self.pick(SERDES),
            "serde_params": self.pick(DIALECTS),
            "props": self.pick(PROPERTIES),
            "cols": self.columns([0, 1, 3, 6, 7]),
            "partition_keys": self.columns([0, 1, 1, 2]),
        }

    def drifted(self, name):
        new = self.definition()
        drift_rates = {"cols": 0.6}
        current = self.definitions[name]
        return {
            field: (
                new[field]
                if self.chance(drift_rates.get(field, 0.05))
                else current[field]
            )
            for field in current
        }

    def partition(self, name):
        definition = self.definitions[name]
        n_values = len(definition["partition_keys"]) + self.chance(0.05)
        vals = [
            self.pick(MARKERS if self.chance(0.06) else VALUES) for _ in range(n_values)
        ]
        base_table = (
            self.definitions[self.pick(self.names)] if self.chance(0.03) else definition
        )
        return {
            "vals": vals,
            "location": (
                None if self.chance(0.03) else self.place(base_table["location"])
            ),
        }

    def event(self, seq):
        name = self.name()
        kind = self.pick(KINDS)
        time = self.time()
        if name == self.names[0] and self.chance(0.7):
            kind = "add_partition"

        def make_definition():
            return self.drifted(name) | {
                field: None for field in ("cols", "partition_keys") if self.chance(0.03)
            }

        def make_partition():
            return self.partition(name) | ({"vals": None} if self.chance(0.03) else {})

        row = {
            "seq": seq,
            "event_time": time,
            "received_at": self.time(),
            "kind": kind,
            "ok": self.chance(0.95),
        }
        row |= {"db": name[0], "tbl": name[1], "new_def": make_definition()}
        if kind == "alter_table" or self.chance(0.02):
            old_names = [
                self.name(),
                self.name(),
                (self.pick(DATABASES), name[1]),
                (None, name[1]),
                (name[0], None),
            ]
            row["old_db"], row["old_tbl"] = (
                name if self.chance(0.6) else self.pick(old_names)
            )
            row["old_def"] = None if self.chance(0.05) else make_definition()
        if kind.endswith("partition") or self.chance(0.02):
            n_partitions = (
                self.pick([0, 1, 1, 1, 2, 3, 5])
                if self.chance(0.985)
                else self.pick([100, 101, 230])
            )
            row["partition_list"] = (
                None
                if self.chance(0.05)
                else [make_partition() for _ in range(n_partitions)]
            )
            row["old_partition"] = (
                make_partition()
                if self.chance(0.9 if kind == "alter_partition" else 0.05)
                else None
            )
        return row

    def stored(self, place):
        path = f"{place.rstrip('/')}/{self.pick(['', '', '', 'sub/', '/'])}{self.pick(FILE_NAMES)}"
        return {
            "path": path,
            "size": self.pick([0, 1, 5, 70, 900, -1]),
            "modified": self.pick([START, self.time()]),
        }

    def text_record(self, separator):
        return separator.join(self.some(FIELD_TEXTS, 7))

    def json_record(self, keys, values):
        if self.chance(0.1):
            return self.pick(BROKEN_JSON)
        sampled_keys = self.random.sample(keys, self.random.randint(0, len(keys)))
        space = self.pick(["", "", " ", "\n"])
        members = ",".join(
            f'{space}"{key}"{space}:{space}{self.pick(values)}' for key in sampled_keys
        )
        return f"{space}{{{members}{space}}}"

    def log_record(self):
        def make_device():
            return f'{{"device":{{"os":{self.pick(JSON_VALUES)},"build":{self.pick([*JSON_VALUES, "2.0"])}}}}}'

        contexts = [
            make_device(),
            make_device(),
            f'{{"retries":{self.pick(JSON_VALUES)},"device":{self.pick(JSON_VALUES)}}}',
        ]
        keys = [
            "log_id",
            "userId",
            "userid",
            "severity",
            "latency_ms",
            "tags",
            "ctx",
            "CTX",
        ]
        return self.json_record(
            keys, [*JSON_VALUES, *contexts, *contexts, "1.50", "1e2", '"1e999"']
        )

    def xml_record(self):
        tags = self.random.sample(
            [
                "parcel_id",
                "shipped_on",
                "weight_kg",
                "carrier",
                "Carrier",
                "remark",
                "dock",
            ],
            4,
        )
        children = "".join(
            f"<{tag}{self.pick(['', '', ' u="/>"'])}>{self.pick(XML_TEXTS)}</{tag}>\n"
            for tag in tags
        )
        xml = f"<parcel{self.pick(['', ' carrier="x"'])}>{children}</parcel>"
        edge_cases = [
            xml[:-3],
            xml + "x",
            xml * 2,
            xml + "<x/>",
            xml.replace("parcel>", "Parcel>"),
            "",
            "<parcel/>",
        ]
        return self.pick(
            [xml, f" {xml}\n", f'<?xml version="1.0"?>{xml}']
            if self.chance(0.8)
            else edge_cases
        )

    def record(self, name):
        definition = self.definitions[name]
        if "Json" in (definition["serde"] or ""):
            return self.json_record(
                [*COLUMN_NAMES, "USERID", "B"], JSON_VALUES + WRITTEN_JSON_VALUES
            )
        serde_params = definition["serde_params"] or {}
        return self.text_record(
            serde_params.get("field.delim") or serde_params.get("separatorChar") or ","
        )


def write_edge_case_lake(folder, seed):
    """Generate all exported tables, write them to ``folder`` and return its path."""
    lake = _LakeGenerator(seed)

    def make_row(name, **fields):
        return {"db": name[0], "tbl": name[1], **fields}

    tables = [
        make_row(
            name,
            table_id=table_id,
            created_at=lake.pick([None, lake.time()]),
            **lake.definitions[name],
        )
        for name, table_id in zip(
            lake.names[:-5], lake.random.sample(range(-20, 500), len(lake.names))
        )
    ]
    partitions = [
        make_row(name := lake.name(), partition_id=3 * i, **lake.partition(name))
        for i in range(420)
    ]
    seqs = sorted(lake.random.sample(range(-(10**6), 10**15), 900))

    mirror_tables = []
    mirror_partitions = []
    mirror_files = {}
    for name in [lake.names[0], *lake.random.sample(lake.names[1:], 45)]:
        mirror_def = lake.drifted(name)
        mirror_def["location"] = mirror_def["location"] or "s3a://b/unknown"
        mirror_def["cols"] = [
            col | {"src_pos": lake.pick([i, i, i, 1, 9])}
            for i, col in enumerate(mirror_def["cols"], start=1)
        ]
        last_seq = lake.pick([None, lake.pick(seqs), lake.pick(seqs)])
        mirror_tables.append(
            make_row(
                name,
                shared_root=lake.pick([None, "lake_root"]),
                last_seq=last_seq,
                **mirror_def,
            )
        )
    for _ in range(300):
        name, rel_location = lake.name(), lake.relative()
        mirror_partitions.append(
            make_row(name, vals=lake.partition(name)["vals"], rel_location=rel_location)
        )
        base = lake.definitions[name]["location"]
        file = lake.stored(
            f"{base.rstrip('/')}/{rel_location}"
            if base and lake.chance(0.985)
            else "s3a://b/moved"
        )
        mirror_files[name, file["path"]] = make_row(
            name, rel_location=lake.pick([rel_location] * 5 + [None]), **file
        )

    locations = [row["location"] for row in tables + partitions if row["location"]] + [
        "s3a://b/lost",
        "gs://g/lost/é",
        "",
    ]
    objects = [lake.stored(lake.pick(locations)) for _ in range(1200)] + [
        {"path": "bare", "size": 3, "modified": START}
    ]
    objects += [file for file in mirror_files.values() if lake.chance(0.8)]

    log_paths = [
        row["path"] for row in objects if row["path"].startswith("s3a://b/logs/")
    ]
    records = [
        (("web", "app_logs"), lake.pick(log_paths), lake.log_record())
        for _ in range(400)
    ]
    records += [
        (name, "/".join(name), lake.record(name))
        for name in lake.names[1:]
        for _ in range(60)
    ]
    for _ in range(400):
        records.append(
            (
                ("metering", "meter_readings"),
                f"m/{lake.pick('abc')}/f",
                lake.text_record("|"),
            )
        )
        records.append((("support", "tickets"), "tickets", lake.text_record(",")))
        records.append((("depot", "stock_counts"), "stock", lake.text_record("\t")))
        records.append((("logistics", "parcels"), "parcels", lake.xml_record()))
    meter_table = ("metering", "meter_readings")
    for rel_location, vals in [
        ("a", ["2025-02-01", "1"]),
        ("a", ["x"]),
        ("c", ["2025-01-02", " 2"]),
    ]:
        mirror_partitions.append(
            make_row(meter_table, vals=vals, rel_location=rel_location)
        )
    for rel_location in "ab":
        path = f"m/{rel_location}/f"
        mirror_files[meter_table, path] = make_row(
            meter_table, rel_location=rel_location, path=path, size=1, modified=START
        )
    stock_positions = {"qty": 3, "sku": 1, "unit_cost": 3}
    stock_columns = [
        {"name": name, "type": "string", "src_pos": i}
        for name, i in stock_positions.items()
    ]
    mirror_tables.append(
        make_row(
            ("depot", "stock_counts"),
            location="stock",
            cols=stock_columns,
            partition_keys=[],
        )
    )
    mirror_files["stock"] = make_row(
        ("depot", "stock_counts"), path="stock", size=1, modified=START
    )
    base_def = {"location": "s3://b/records", "cols": [], "partition_keys": []}
    tables.append(
        make_row(("logistics", "parcels"), table_id=900, serde="XmlSerDe", **base_def)
    )
    csv_params = {"quoteChar": '"', "escapeChar": "\\", "line.delim": "\r\n"}
    tables.append(
        make_row(
            ("support", "tickets"),
            table_id=901,
            serde="CsvSerDe",
            serde_params=csv_params,
            **base_def,
        )
    )

    roots = [
        ("PUBLIC", "s3://b/wh/"),
        ("SALES", "s3://b"),
        ("sales", "gcs://g"),
        ("field ops", None),
    ]
    return write_export(
        folder,
        catalog_tables=tables,
        catalog_partitions=lake.repeated(partitions),
        catalog_events=lake.repeated([lake.event(seq) for seq in seqs]),
        mirror_tables=mirror_tables,
        mirror_partitions=lake.repeated(mirror_partitions),
        mirror_files=lake.repeated(list(mirror_files.values())),
        storage_objects=lake.repeated(objects),
        file_records=[
            make_row(name, path=path, record_no=i, body=body)
            for i, (name, path, body) in enumerate(records, 1)
        ],
        listed_namespaces=[
            {"entry": entry}
            for entry in ["SALES", "sales", '"sales"', '"Field Ops"', " web", ""]
        ],
        storage_roots=[
            {
                "root_id": i,
                "root_namespace": namespace,
                "root_name": "Lake_Root",
                "url": url,
            }
            for i, (namespace, url) in enumerate(roots)
        ],
    )
