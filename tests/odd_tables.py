"""Small edge-case tables that satisfy the data contract but violate all other assumptions.

All values, including the corrupted files, are synthetic. They are sampled from short lists to
produce key collisions, timestamp ties and every combination of passing and failing rules.
"""

import copy
import csv
import io
import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from mastermill.model.documents import DOCUMENT
from mastermill.model.staging import STAGE_COLUMNS
from mastermill.model.targets import MATERIAL, SALES_ORG, UNIT
from mastermill.operators.schemas import lowercase_field_names
from mastermill.sources.tables import SCHEMAS

TEXTS = [
    "a",
    "A",
    " a ",
    "NULL",
    'say "hi", ok',
    "two\r\nlines\n",
    "back\\slash",
    "मक्का",
    "🌽",
    "～",
]
NUMBERS = [
    "1",
    "1.000",
    "6",
    " 2,5 ",
    "0",
    "-3",
    "1500",
    "n/a",
    "1.",
    "1e3",
    "1\n",
    "1234567890123",
]
DATES = [
    "20240229",
    "2024-02-29",
    "2024-02-29T23:30:00-08:00",
    "0001-01-01 x\ny",
    "15821010",
] * 12
BAD_DATES = ["20230229", "00000101", " 2024-01-01", "2024-01-01\n", "2024-1-1"]
MATERIAL_NUMBERS = [f"{n:03}" for n in range(24)] + ["000"] * 10 + ["0", "é"]
UNIT_CODES = ["KG", "BAG", "BOX", "PAL", "EA", "kg", "KG "]
WEIGHT_UNITS = ["KG", "KG", "G", "LB", "kg"]
BARCODES = [
    "4006381333931",
    "4006381333932",
    "96385074",
    "036000291452",
    "00000000",
    "1234567",
]

# Candidate values keyed by lowercase field name suffix; the first matching suffix is used.
VALUES = {
    "materialid": ["m"],
    "materialnumber": MATERIAL_NUMBERS,
    "successormaterial": [*MATERIAL_NUMBERS, "gone", *[None] * 6],
    "source": ["08", "08", "08", "BC", "BC", "8"],
    "countrycode": ["IN", "IN", "IN", "LK", "08", "a/b %"],
    "materialtype": ["FERT", "FERT", "FERT", "YK", "YV"],
    "materialgroup": ["G1", "G2", "G3", "G4", "GS010"],
    "crossplantmaterialstatus": ["4", "7", "9", "04"],
    "baseunitofmeasure": ["KG", "BAG", "EA", "ST"],
    "level5": ["1", "2", "3", "128", "0128"],
    "deleted": ["false", "false", "true", "TRUE"],
    "date": DATES + BAD_DATES,
    "classifications.name": ["YCS_SMT", "SG_CORN", "SG_CORN", "sg_corn "],
    "characteristics.name": ["YCS_BRAND", "SG_BRAND", "SG_BRAND", "ſG_BRAND"],
    "org": ["IN01", "IN07", "in01", "LK01", "NULL"],
    "channel": ["91", "84", "10", "NULL"],
    "language": ["EN", "EN", "en", "HI", "DE"],
    "description": [
        "seed 5kg bag",
        "BAG, 5KG: seed",
        "seed 5kg bag red",
        "straße",
        "-",
        *TEXTS[3:6],
    ],
    "unitofmeasure": UNIT_CODES,
    "sales_uom": UNIT_CODES,
    "weightunit": WEIGHT_UNITS,
    "internationalarticlenumber": [
        *BARCODES,
        "96385074\n",
        *(f"{n:013}" for n in range(1, 150)),
    ],
    **dict.fromkeys(
        ["factor", "grossweight", "weightgross", "weightnet", "volume"], NUMBERS
    ),
}

FILENAMES = [
    *(f"m{n % 3}_{20240301000000 + n // 2 * 1000000}.json" for n in range(56)),
    "manual copy.json",
    "_hidden_20240305000000.json",
    "ü:x/*+%41'${a}_20240305000000.json",
    "never_20241399000000.json",
    "leap_20240301235960.json",
    "long_120240305000000.json",
    "m_20240305000000.JSON",
    "m_20240305000000.json.tmp",
]

MALFORMED_BODIES = [
    "",
    "",
    '{"materials": [{"materialNumber": "001"}',
    '{"materials": []} trailing',
    '[{"materials": [{"materialNumber": "001"}]}]',
    '{"materials": {"materialNumber": "001"}}',
    '{"materials": [{"materialNumber": "001"}, {"sales": [{"distributionChains": {}}]}]}',
    '{"Materials": []}',
    '{"materials": [null, {"name": 1.50, "source": true, "x": [[{"y.z": null}]], "X": 1}]}',
    '{"materials": []}',
]

# Synthetic payloads with invalid or irregular JSON.
EDGE_CASE_BODIES = [
    " \n",
    "7",
    "{'materials': []}",
    '{"materials": [{},]}',
    '{"materials": []}, "end_of_delivered_file"]}',
    '{"materials": 1, "materials": [3, "{}", [], {}, {"sales": 1, "sales": [null]}]}',
    '{"materials": [{"sales": [{"distributionChains": [[]]}], "unitsOfMeasure": "x"}]}',
    '{"materials": [{"companyData": {"packing": []}}, {"dimensions": {"weightNet": 2.0E+03}}]}',
    '{"materials": [{"a.b": 1, "a": {"b": "#2"}, "c": {"d": 1}, "c": {}}]}',
    '{"materials": [{"": [[1.5], {"e": "\\":"}]}]}',
    '{"materials": [{"name": null, "registrations": [], "internationalArticles": null}]}',
    '{"materials": [{"created": {"userId": "a"}, "updated": {"userId": false, "time": true}}]}',
    '{"materials": [' + '{"deep": ' * 20 + "[true]" + "}" * 20 + "]}",
]


def build_tables(seed):
    """Generate all tables as lists of row dicts, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    files = generator.landing_files()
    stage_rows = [generator.stage_row() for _ in range(110)]
    stage_rows += [generator.varied(row) for row in stage_rows[:40]]
    edge_case_files = [
        {"filename": f"_{n}.json", "body": body}
        for n, body in enumerate(EDGE_CASE_BODIES)
    ]
    return {
        "landing_files": files,
        "inbox_files": files + edge_case_files,
        "material_docs": generator.archive(),
        "material_stage": stage_rows,
        "stage_csv_files": generator.csv_files(),
        "load_log": generator.load_log(files),
        "market_rules": generator.market_rules(),
        MATERIAL.table: generator.target_rows(MATERIAL, MATERIAL.key, unique=True),
        SALES_ORG.table: generator.sales_rows(stage_rows),
        UNIT.table: generator.target_rows(
            UNIT, ("materialnumber", "countrycode"), unique=False
        ),
    }


def write(tables, output_dir):
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")


class _RandomDataGenerator(random.Random):
    def filled(self, name):
        name = name.lower()
        return self.choice(
            next((v for suffix, v in VALUES.items() if name.endswith(suffix)), TEXTS)
        )

    def value(self, data_type, name):
        if self.random() < 0.04:
            return None
        if isinstance(data_type, ArrayType):
            length = self.choice([0, 1, 1, 2, 2, 2, 2, 3])
            return [self.value(data_type.elementType, name) for _ in range(length)]
        if isinstance(data_type, StructType):
            present_fields = [field for field in data_type if self.random() > 0.02]
            return {
                f.name: self.value(f.dataType, f"{name}.{f.name}")
                for f in present_fields
            }
        return "" if self.random() < 0.04 else self.filled(name)

    def document(self, schema):
        """Generate a random document, usually with a material type valid for its source."""
        document = self.value(schema, "")
        general_key, type_key = (
            n if schema is DOCUMENT else n.lower()
            for n in ("generalData", "materialType")
        )
        if document and document.get(general_key) and self.random() < 0.8:
            document[general_key][type_key] = (
                "YK" if document.get("source") == "BC" else "FERT"
            )
        return document

    def moment(self):
        """Return a random timestamp, in 12-hour steps, around the start of DST in New York."""
        return datetime(2024, 3, 7, 2, 30) + timedelta(hours=12 * self.randrange(12))

    def varied(self, row):
        """Copy the row, resampling its unit gross weight with 50% probability."""
        return row | (
            {"grossweight": self.filled("grossweight")} if self.random() < 0.5 else {}
        )

    def landing_files(self):
        bodies = []
        for _ in range(len(FILENAMES) - len(MALFORMED_BODIES) - 2):
            documents = [self.document(DOCUMENT) for _ in range(self.randint(1, 5))]
            if documents[0] and self.random() < 0.4:
                resampled_field = self.choice(["sales", "generalData", "name"])
                documents.append(
                    documents[0]
                    | {
                        resampled_field: self.value(
                            DOCUMENT[resampled_field].dataType, ""
                        )
                    }
                )
            json_options = {
                "indent": self.choice([None, 1]),
                "ensure_ascii": self.random() < 0.5,
            }
            bodies.append(json.dumps({"materials": documents}, **json_options))
        return [
            {
                "filename": name,
                "arrived_at": self.moment()
                + timedelta(self.choice([0, 0, 150]), microseconds=5),
                "body": body,
            }
            for name, body in zip(
                FILENAMES, MALFORMED_BODIES + bodies[:2] + bodies, strict=True
            )
        ]

    def archive(self):
        documents = [
            self.document(lowercase_field_names(DOCUMENT)) or {} for _ in range(220)
        ]
        documents += copy.deepcopy(documents[:60])
        return [
            document
            | {
                "doc_id": doc_id,
                "filename": self.choice(FILENAMES),
                "sent_at": self.moment(),
                "arrived_at": self.moment()
                + timedelta(microseconds=self.choice([0, 1])),
            }
            for doc_id, document in zip(
                self.sample(range(-50, 1000), len(documents)), documents
            )
        ]

    def stage_row(self):
        row = {column: self.value(None, column) for column in STAGE_COLUMNS}
        return row | {
            "filename": self.choice(FILENAMES),
            "countrycode": self.filled("countrycode"),
        }

    def csv_files(self):
        def to_csv(rows, **csv_options):
            buffer = io.StringIO()
            csv.writer(buffer, **csv_options).writerows(
                [['odd "header"', "x\ny"], *rows]
            )
            return buffer.getvalue()

        rows = [list(self.stage_row().values()) for _ in range(12)]
        bodies = [
            to_csv(rows[:3] + rows[:1], lineterminator="\n"),
            to_csv(rows[3:6], quoting=csv.QUOTE_ALL),
            to_csv(rows[6:9]).removesuffix("\r\n"),
            to_csv([rows[9], rows[10][:-1]]),
            to_csv([rows[9], [*rows[10], ""]]),
            to_csv(rows[9:]) + "\n",
            to_csv(rows[9:]).removesuffix("\r\n") + '"',
            "header\n" + "," * 85,
            to_csv([]),
            "",
        ]
        return [
            {"csv_name": f"export {n}.csv", "body": body}
            for n, body in enumerate(bodies)
        ]

    def load_log(self, files):
        attempts = []
        for file in self.choices(files, k=90) + [files[0] | {"filename": "gone.json"}]:
            ended_at = file["arrived_at"] + timedelta(
                hours=self.choice([-1, 0, 5, 72, 73])
            )
            attempts.append(
                {
                    "run_id": self.randrange(25),
                    "filename": file["filename"],
                    "started_at": ended_at
                    - timedelta(hours=self.choice([-1, 1, 1, 24])),
                    "ended_at": None if self.random() < 0.3 else ended_at,
                }
            )
        return attempts + attempts[:10]

    def market_rules(self):
        fields = {
            "sales_org": "org",
            "channel": "channel",
            "language": "language",
            "class_name": "classifications.name",
            "char_name": "characteristics.name",
        }
        return [
            {"countrycode": country, "list_name": name, "code": self.filled(field)}
            for country in ("IN", "08", "a/b %", "")
            for name, field in fields.items()
            for _ in range(3)
            if (country, name) != ("08", "channel")
        ]

    def target_rows(self, target, non_null_columns, unique):
        rows = []
        for _ in range(120):
            row = {column: self.value(None, column) for column in target.columns}
            row |= {column: self.filled(column) for column in non_null_columns}
            for column in ("created_date", target.updated, *target.dates):
                row[column] = date(2023, 1, self.randint(1, 3))
            rows.append(row | {"filename": self.choice(FILENAMES)})
        if unique:
            return _deduplicate_by_key(rows, target.key)
        return rows + rows[:10] + [row | {"filename": "z.json"} for row in rows[5:20]]

    def sales_rows(self, stage_rows):
        """Generate sales rows, reusing some staged keys as random nine-column keys rarely match."""
        rows = self.target_rows(SALES_ORG, SALES_ORG.key, unique=True)
        for row in rows[::4]:
            row["sales_unitofmeasure"] = "NULL"
        for row, stage_row in zip(rows, stage_rows[:25]):
            row |= {
                column: stage_row[SALES_ORG.origins[column]] or "NULL"
                for column in SALES_ORG.key
            }
        return _deduplicate_by_key(rows, SALES_ORG.key)


def _deduplicate_by_key(rows, key):
    return list({tuple(row[column] for column in key): row for row in rows}.values())
