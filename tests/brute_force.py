"""Naive reference implementation of the load, run file by file and row by row to verify the jobs.

Only the document schema is reused from the library.
"""

import json
import re
from collections import defaultdict
from datetime import date
from itertools import product

from pyspark.sql.types import ArrayType, StructType

from mastermill.model.documents import DOCUMENT
from mastermill.model.targets import MATERIAL, SALES_ORG, TARGETS, UNIT
from tests.load_rules import (
    CODES,
    EXCLUDED_GROUPS,
    TARGET_MAPPINGS,
    GENERAL_COLUMNS,
    STAGE_COLUMNS,
)

KEY = ("materialid", "materialnumber", "source")
NULL_ROWS = [{}]


def field(record, path):
    for name in path.split("."):
        record = (record or {}).get(name)
    return record


def flatten_children(parents, name):
    """Flatten the array field ``name`` of all parents into a single list."""
    return [entry or {} for parent in parents for entry in field(parent, name) or []]


def version(filename):
    match = re.search(r"_([0-9]{14})\.json\Z", filename)
    return match and match[1]


def sort_filenames(filenames):
    return sorted(filenames, key=lambda name: (version(name) or "", name))


def parse_date(text):
    match = re.fullmatch(
        r"([0-9]{8})|([0-9]{4}-[0-9]{2}-[0-9]{2})([T ].*)?", text or "", re.DOTALL
    )
    try:
        return date.fromisoformat(match[1] or match[2]) if match else None
    except ValueError:
        return None


def distinct(rows):
    return list({tuple(row.items()): row for row in rows}.values())


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row.get(column) for column in key)].append(row)
    return groups


def parse_raw_documents(file):
    """Return the raw documents in a file, or None if the file is unreadable."""
    try:
        documents = json.loads(file["body"], parse_int=str, parse_float=str)[
            "materials"
        ]
        _apply_declared_schema(documents, ArrayType(DOCUMENT))
    except (ValueError, TypeError, KeyError):
        return None
    return documents if file["filename"].endswith(".json") else None


def parse_documents(file):
    """Return a file's documents projected onto the declared schema, with lowercase field names."""
    return [
        _apply_declared_schema(document or {}, DOCUMENT)
        for document in parse_raw_documents(file) or []
    ]


def in_scope(document):
    get_general = (document["generaldata"] or {}).get
    if document["source"] == "08":
        return (
            get_general("materialtype") == "FERT"
            and get_general("materialgroup") not in EXCLUDED_GROUPS
        )
    return (
        document["source"] == "BC"
        and get_general("crossplantmaterialstatus") in ("4", "7", "8", "9")
        and get_general("materialtype") in ("YBIO", "YK", "YV")
        and get_general("baseunitofmeasure") != "ST"
        and get_general("producthierarchylevel5") not in ("5800", "0128")
    )


def extract_general_data(documents, without=()):
    source_paths = {
        column: path
        for column, path in GENERAL_COLUMNS.items()
        if column not in without
    }
    return [
        {c: field(d, path) for c, path in source_paths.items()}
        for d in documents
        if in_scope(d)
    ]


def extract_classes(entries, tested=True):
    return [
        {
            "clsfic_name": c.get("name"),
            "clsfic_type": c.get("type"),
            "clsfic_status": c.get("status"),
        }
        for c in entries
        if not tested
        or (c.get("name") in CODES["class_name"] and "" not in (c["type"], c["status"]))
    ]


def extract_characteristics(parents, tested=True):
    return [
        {
            "clsfic_char_name": c.get("name"),
            "clsfic_char_value": c.get("value"),
            "clsfic_char_desc": c.get("description"),
        }
        for c in flatten_children(parents, "characteristics")
        if not tested
        or (c.get("name") in CODES["char_name"] and c["description"] != "")
    ]


def build_sales_pairs(entries, chains):
    return [
        {
            "salesorg": entry["salesorg"],
            "distributionchannel": chain["distributionchannel"],
            "materialgroupfive": chain["materialgroupfive"],
            "sales_uom": chain["unitofmeasure"],
        }
        for entry, chain in product(entries, chains)
        if entry.get("salesorg") in CODES["sales_org"]
        and chain.get("distributionchannel") in CODES["channel"]
        and chain["materialgroupfive"] != ""
    ]


def extract_sales_texts(chains):
    texts = flatten_children(chains, "salestexts")
    return [
        {"sales_text": t.get("text"), "sales_language": t.get("language")}
        for t in texts
    ]


def extract_english_descriptions(documents):
    return [
        {"material_desc": entry["description"], "material_language": "EN"}
        for entry in flatten_children(documents, "materialdescriptions")
        if entry.get("language") == "EN"
    ]


def extract_units(documents):
    top_level_fields = (
        "alternateunitofmeasure",
        "conversionfactor",
        "category",
        "displayunitofmeasure",
    )
    source_paths = {name: name for name in top_level_fields}
    for name in ("internationalarticlenumber", "articlenumbercategory"):
        source_paths[f"eaninfo_{name}"] = f"eaninfo.{name}"
    for name in ("volume", "volumeunit", "displayvolumeunit"):
        source_paths[f"uom_{name}"] = f"volume.{name}"
    for name in ("grossweight", "weightunit", "displayweightunit"):
        source_paths[name] = f"weight.{name}"
    return [
        {column: field(unit, path) for column, path in source_paths.items()}
        for unit in flatten_children(documents, "unitsofmeasure")
    ]


def cross_join(*tables):
    return [{k: v for row in rows for k, v in row.items()} for rows in product(*tables)]


def build_market_stage(file, with_texts=False):
    rows = []
    for key, documents in group_rows(parse_documents(file), KEY).items():
        classifications = flatten_children(documents, "classifications")
        entries = flatten_children(documents, "sales")
        chains = flatten_children(entries, "distributionchains")
        texts = extract_sales_texts(chains) if with_texts else []
        rows += cross_join(
            [dict(zip(KEY, key), filename=file["filename"], countrycode="IN")],
            extract_general_data(documents),
            extract_classes(classifications),
            extract_characteristics(classifications),
            cross_join(build_sales_pairs(entries, chains), texts or NULL_ROWS)
            or NULL_ROWS,
            extract_english_descriptions(documents),
            extract_units(documents) or NULL_ROWS,
        )
    return _conform_to_schema(rows, STAGE_COLUMNS)


def build_outer_stage(file):
    excluded_columns = (
        "globalcluster lifecyclephase businessownerapproved approvedformanualexclusion "
        "hybridvalue countrycode"
    ).split()
    columns = [column for column in STAGE_COLUMNS if column not in excluded_columns]
    rows = []
    for key, documents in group_rows(parse_documents(file), KEY).items():
        key_rows = [dict(zip(KEY, key), filename=file["filename"])]
        if not extract_english_descriptions(documents):
            rows += cross_join(key_rows, extract_units(documents))
            continue
        classifications = flatten_children(documents, "classifications")
        entries = flatten_children(documents, "sales")
        chains = flatten_children(entries, "distributionchains")
        branches = (
            extract_general_data(documents, without=excluded_columns),
            extract_classes(classifications, tested=False),
            extract_characteristics(classifications, tested=False),
            cross_join(
                build_sales_pairs(entries, chains),
                extract_sales_texts(chains) or NULL_ROWS,
            ),
            extract_english_descriptions(documents),
            extract_units(documents),
        )
        rows += cross_join(
            key_rows, *(distinct(branch) or NULL_ROWS for branch in branches)
        )
    return _conform_to_schema(
        distinct({column: row.get(column) for column in columns} for row in rows),
        columns,
    )


def build_parent_stage(document):
    classification_rows = [
        row
        for parent in flatten_children([document], "classifications")
        for row in cross_join(
            extract_classes([parent]), extract_characteristics([parent])
        )
    ]
    sales_rows = [
        row
        for entry in flatten_children([document], "sales")
        for chain in flatten_children([entry], "distributionchains")
        for row in cross_join(
            build_sales_pairs([entry], [chain]),
            extract_sales_texts([chain]) or NULL_ROWS,
        )
    ]
    rows = cross_join(
        [
            {column: document[column] for column in (*KEY, "filename")}
            | {"countrycode": "IN"}
        ],
        extract_general_data([document]),
        classification_rows,
        sales_rows or NULL_ROWS,
        extract_english_descriptions([document]),
        extract_units([document]) or NULL_ROWS,
    )
    return [
        row | {"doc_id": document["doc_id"]}
        for row in _conform_to_schema(rows, STAGE_COLUMNS)
    ]


def pack_general_columns(row):
    """Return a staging row with its general columns packed into a single list."""
    other_columns = {
        column: value for column, value in row.items() if column not in GENERAL_COLUMNS
    }
    return other_columns | {
        "general_values": [row[column] for column in GENERAL_COLUMNS if column in row]
    }


def offer(staged_row, target):
    mapping = TARGET_MAPPINGS[target.name]
    row = {column: staged_row[column] for column in mapping.same}
    row |= {
        column: staged_row[source_column]
        for column, source_column in mapping.renamed.items()
    }
    row |= {column: parse_date(row[column]) for column in mapping.dates}
    return row | {
        column: "NULL" for column in mapping.placeholders if row[column] is None
    }


def build_upsert_candidates(staged_rows, target):
    return distinct(offer(row, target) for row in staged_rows)


def should_reject(staged_rows, target):
    by_key = group_rows(
        build_upsert_candidates(staged_rows, target), TARGET_MAPPINGS[target.name].key
    )
    if target is MATERIAL:
        dates = [
            row[column]
            for row in staged_rows
            for column in TARGET_MAPPINGS["material"].dates
        ]
        if any(None in key for key in by_key) or any(
            d is not None and not parse_date(d) for d in dates
        ):
            return True
    return any(len(rows) > 1 and None not in key for key, rows in by_key.items())


def upsert(table, candidates, target, load_date):
    """Upsert candidate rows into ``table`` in place."""
    rows_by_key = group_rows(table, TARGET_MAPPINGS[target.name].key)
    for row in candidates:
        key = tuple(row[column] for column in TARGET_MAPPINGS[target.name].key)
        if None in key or not rows_by_key[key]:
            defaults = (
                {"sales_materialgroupfivedescription": "NULL"}
                if target is SALES_ORG
                else {}
            )
            rows_by_key[key] = [{"created_date": load_date} | defaults]
            table += rows_by_key[key]
        for match in rows_by_key[key]:
            match.update(row, **{TARGET_MAPPINGS[target.name].updated: load_date})


def load_staged(tables, staged_rows, load_date):
    """Upsert each staged file into ``{target: rows}`` in place and return the rejected filenames."""
    by_file = {
        name: rows for (name,), rows in group_rows(staged_rows, ["filename"]).items()
    }
    rejected = {
        name
        for name, rows in by_file.items()
        if any(should_reject(rows, t) for t in tables)
    }
    accepted = sort_filenames(by_file.keys() - rejected)
    for target, table in tables.items():
        candidates = (
            row
            for name in accepted
            for row in build_upsert_candidates(by_file[name], target)
        )
        upsert(table, candidates, target, load_date)
    return rejected


def load_files(tables, files, load_date):
    """Stage and upsert landing files, and return the load status and row counts of each."""
    staged_by_file = {file["filename"]: build_market_stage(file) for file in files}
    rejected = load_staged(
        tables, [row for rows in staged_by_file.values() for row in rows], load_date
    )
    outcomes = []
    for file in files:
        name, status = file["filename"], "loaded"
        if not name.endswith(".json"):
            status = "skipped"
        elif parse_raw_documents(file) is None:
            status = "unreadable"
        elif name in rejected:
            status = "rejected"
        counts = {
            t: (
                len(build_upsert_candidates(staged_by_file[name], t))
                if status == "loaded"
                else 0
            )
            for t in TARGETS
        }
        outcomes.append(
            {
                "filename": name,
                "status": status,
                "staged_rows": len(staged_by_file[name]),
                "material_rows": counts[MATERIAL],
                "sales_rows": counts[SALES_ORG],
                "unit_rows": counts[UNIT],
            }
        )
    return outcomes


def parse_csv_records(body):
    """Parse CSV character by character, skipping the header; return None on an unclosed quote."""
    records = []
    record = []
    value = None
    in_quotes = False
    prev_char = ""
    for char, next_char in zip(body, body[1:] + "\0"):
        if char == '"':
            value = (value or "") + ('"' if prev_char == '"' and not in_quotes else "")
            in_quotes = not in_quotes
        elif not in_quotes and char in ",\n":
            record, value = [*record, value], None
            if char == "\n":
                records, record = [*records, record], []
        elif in_quotes or char + next_char != "\r\n":
            value = (value or "") + char
        prev_char = char
    if record or value is not None:
        records.append([*record, value])
    return None if in_quotes else records[1:]


def _conform_to_schema(rows, columns):
    return [{column: row.get(column) or None for column in columns} for row in rows]


def _apply_declared_schema(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, ArrayType):
        if not isinstance(value, list):
            raise TypeError(value)
        return [_apply_declared_schema(entry, data_type.elementType) for entry in value]
    if isinstance(data_type, StructType):
        if not isinstance(value, dict):
            raise TypeError(value)
        return {
            f.name.lower(): _apply_declared_schema(value.get(f.name), f.dataType)
            for f in data_type
        }
    return value if isinstance(value, str) else json.dumps(value)
