"""Columns of the wide staging table and their mappings to source document fields."""

from collections.abc import Mapping
from dataclasses import dataclass

from mastermill.model.documents import (
    ATTRIBUTE_FIELDS,
    DIMENSION_FIELDS,
    DOCUMENT_KEY,
    GENERAL_FIELDS,
    LIFE_CYCLE_FIELDS,
    PACKING_FIELDS,
)


@dataclass(frozen=True, eq=False)
class ChildEntity:
    """A type of child record nested in a document.

    ``path`` lists the nested arrays from the document root to the records, and ``columns`` maps
    each staging column to its source field within a record.
    """

    name: str
    path: tuple[str, ...]
    columns: Mapping[str, str]


def _map_nested_fields(parent: str, fields: str, prefix: str = "") -> dict[str, str]:
    return {prefix + field: f"{parent}.{field}" for field in fields.lower().split()}


GENERAL_COLUMNS = {
    **_map_nested_fields("generaldata", GENERAL_FIELDS),
    **_map_nested_fields("dimensions", DIMENSION_FIELDS, prefix="dim_"),
    **_map_nested_fields("companydata.general", LIFE_CYCLE_FIELDS),
    **_map_nested_fields("companydata.packing", PACKING_FIELDS),
    **_map_nested_fields("attributes", ATTRIBUTE_FIELDS),
}

CLASSES = ChildEntity(
    "classes",
    ("classifications",),
    {"clsfic_name": "name", "clsfic_type": "type", "clsfic_status": "status"},
)
CHARACTERISTICS = ChildEntity(
    "characteristics",
    ("classifications", "characteristics"),
    {
        "clsfic_char_name": "name",
        "clsfic_char_value": "value",
        "clsfic_char_desc": "description",
    },
)
SALES_ORGS = ChildEntity("sales_orgs", ("sales",), {"salesorg": "salesorg"})
CHAINS = ChildEntity(
    "chains",
    ("sales", "distributionchains"),
    {
        "distributionchannel": "distributionchannel",
        "materialgroupfive": "materialgroupfive",
        "sales_uom": "unitofmeasure",
    },
)
SALES_TEXTS = ChildEntity(
    "sales_texts",
    ("sales", "distributionchains", "salestexts"),
    {"sales_text": "text", "sales_language": "language"},
)
DESCRIPTIONS = ChildEntity(
    "descriptions",
    ("materialdescriptions",),
    {"material_desc": "description", "material_language": "language"},
)
UNITS = ChildEntity(
    "units",
    ("unitsofmeasure",),
    {
        "alternateunitofmeasure": "alternateunitofmeasure",
        "conversionfactor": "conversionfactor",
        "category": "category",
        "displayunitofmeasure": "displayunitofmeasure",
        **_map_nested_fields(
            "eaninfo",
            "internationalarticlenumber articlenumbercategory",
            prefix="eaninfo_",
        ),
        **_map_nested_fields(
            "volume", "volume volumeunit displayvolumeunit", prefix="uom_"
        ),
        **_map_nested_fields("weight", "grossweight weightunit displayweightunit"),
    },
)

CHILD_ENTITIES = (
    CLASSES,
    CHARACTERISTICS,
    SALES_ORGS,
    CHAINS,
    SALES_TEXTS,
    DESCRIPTIONS,
    UNITS,
)

STAGED_PATHS = frozenset(
    [*DOCUMENT_KEY, *GENERAL_COLUMNS.values()]
    + [
        ".".join((*entity.path, field))
        for entity in CHILD_ENTITIES
        for field in entity.columns.values()
    ]
)

# Maintained manually in the material table; not present in source documents.
MANUAL_COLUMNS = ("businessownerapproved", "approvedformanualexclusion", "hybridvalue")

_CHILD_COLUMNS = (
    *CLASSES.columns,
    *CHARACTERISTICS.columns,
    *SALES_ORGS.columns,
    "distributionchannel",
    "materialgroupfive",
    *SALES_TEXTS.columns,
    "sales_uom",
    *DESCRIPTIONS.columns,
    *UNITS.columns,
)

STAGE_COLUMNS = (
    *DOCUMENT_KEY,
    *GENERAL_COLUMNS,
    *_CHILD_COLUMNS,
    *MANUAL_COLUMNS,
    "filename",
    "countrycode",
)

# The outer staging table feeds no target, so it has no life cycle, manual or country columns.
OUTER_GENERAL_COLUMNS = {
    column: source_path
    for column, source_path in GENERAL_COLUMNS.items()
    if column not in LIFE_CYCLE_FIELDS.lower().split()
}
OUTER_STAGE_COLUMNS = (
    *DOCUMENT_KEY,
    *OUTER_GENERAL_COLUMNS,
    *_CHILD_COLUMNS,
    "filename",
)

# Headers expected by desktop users of the outer export, where they differ from staging names.
DESKTOP_HEADERS = {
    "dim_weightunit": "weightUnit",
    "dim_weightnet": "weightNet",
    "dim_weightgross": "weightGross",
    "dim_volume": "volume",
    "dim_volumeunit": "volumeUnit",
    "dim_sizedimensions": "sizeDimensions",
    "material_desc": "description",
    "material_language": "materiallanguage",
    "grossweight": "uom_grossweight",
    "weightunit": "uom_weightunit",
    "displayweightunit": "uom_displayweightunit",
}
