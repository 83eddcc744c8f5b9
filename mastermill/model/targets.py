"""Definitions of the three target tables upserted from staging."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import DateType, StringType, StructField, StructType

from mastermill.model.documents import DIMENSION_FIELDS, DOCUMENT_KEY, GENERAL_FIELDS

CREATED_DATE_COLUMN = "created_date"

# Sentinel for missing values in key columns, where a real null would never match.
NULL_PLACEHOLDER = "NULL"

# Join key from sales and unit rows, which have no source system column, to material rows.
CHILD_KEY = ("materialnumber", "countrycode")


@dataclass(frozen=True, eq=False)
class TargetTable:
    """Schema and upsert rules of a target table.

    Attributes:
        name: Short name used in reports.
        columns: All columns, in order.
        key: Merge key used to match incoming rows to existing rows.
        renamed: Mapping from target column to staging column, where the names differ.
        updated: Audit column set to the load date whenever the row is upserted.
        dates: Columns parsed from staged date strings.
        placeholders: Columns in which missing values are replaced with ``NULL_PLACEHOLDER``.
        unstaged: Columns initialized to ``NULL_PLACEHOLDER`` and then only edited manually.
        key_required: Whether a null in the key causes the file to be rejected.
    """

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    renamed: Mapping[str, str]
    updated: str = "last_updated_date"
    dates: tuple[str, ...] = ()
    placeholders: tuple[str, ...] = ()
    unstaged: tuple[str, ...] = ()
    key_required: bool = False

    @property
    def table(self) -> str:
        """Name of the stored table."""
        return f"{self.name}_target"

    @property
    def date_columns(self) -> set[str]:
        """Date-typed columns; all others are strings."""
        return {CREATED_DATE_COLUMN, self.updated, *self.dates}

    @property
    def schema(self) -> StructType:
        """Schema of the stored table."""
        date_cols = self.date_columns
        return StructType(
            [
                StructField(c, DateType() if c in date_cols else StringType())
                for c in self.columns
            ]
        )

    @property
    def origins(self) -> dict[str, str]:
        """Mapping from target column to staging column, for all columns loaded from staging."""
        target_only_cols = {CREATED_DATE_COLUMN, self.updated, *self.unstaged}
        return {
            c: self.renamed.get(c, c) for c in self.columns if c not in target_only_cols
        }

    @property
    def values(self) -> list[str]:
        """Non-key columns that can conflict between rows with the same file and key."""
        return [c for c in self.origins if c not in (*self.key, "filename")]

    @property
    def overwritten(self) -> list[str]:
        """Columns updated when an upsert matches an existing row."""
        return [*self.values, "filename", self.updated]


MATERIAL = TargetTable(
    name="material",
    columns=(
        *DOCUMENT_KEY,
        "materialdescription",
        *(field for field in GENERAL_FIELDS.lower().split() if field != "division"),
        "globalcluster",
        "lifecyclephase",
        "packagesize",
        "brandcode",
        "branddescription",
        "hybridvalue",
        "approvedformanualexclusion",
        "businessownerapproved",
        "filename",
        "countrycode",
        CREATED_DATE_COLUMN,
        "updateddate",
        "productname",
        "quantitypershippingunit",
        "businessgroup",
        "lineofbusiness",
        "packagingcode",
    ),
    key=("materialnumber", "source", "countrycode"),
    renamed={
        "materialdescription": "material_desc",
        "packagesize": "unitofmeasureforprimarypackaging",
        "branddescription": "brandname",
    },
    updated="updateddate",
    dates=("materialrecordcreatedate", "materialrecordchangeddate"),
    key_required=True,
)

_SALES_AREA = (
    "sales_org",
    "sales_distributionchannel",
    "sales_unitofmeasure",
    "salestexts_text",
    "division",
    "salestexts_language",
)

SALES_ORG = TargetTable(
    name="sales_org",
    columns=(
        "materialnumber",
        *_SALES_AREA,
        "filename",
        "countrycode",
        CREATED_DATE_COLUMN,
        "sales_materialgroupfive",
        "sales_materialgroupfivedescription",
        "last_updated_date",
    ),
    key=("materialnumber", "countrycode", *_SALES_AREA, "sales_materialgroupfive"),
    renamed={
        "sales_org": "salesorg",
        "sales_distributionchannel": "distributionchannel",
        "sales_unitofmeasure": "sales_uom",
        "salestexts_text": "sales_text",
        "salestexts_language": "sales_language",
        "sales_materialgroupfive": "materialgroupfive",
    },
    placeholders=(*_SALES_AREA, "sales_materialgroupfive"),
    unstaged=("sales_materialgroupfivedescription",),
)

_DIMENSIONS = {
    f"dimensions_{field}": f"dim_{field}" for field in DIMENSION_FIELDS.lower().split()
}

UNIT = TargetTable(
    name="unit",
    columns=(
        "materialnumber",
        "alternateunitofmeasure",
        "conversionfactor",
        "category",
        "displayunitofmeasure",
        "internationalarticlenumber",
        "articlenumbercategory",
        "uom_volume",
        "uom_volumeunit",
        "uom_displayvolumeunit",
        "grossweight",
        "uom_weightunit",
        "displayweightunit",
        *_DIMENSIONS,
        "filename",
        "countrycode",
        CREATED_DATE_COLUMN,
        "last_updated_date",
    ),
    key=("materialnumber", "alternateunitofmeasure", "countrycode"),
    renamed={
        "internationalarticlenumber": "eaninfo_internationalarticlenumber",
        "articlenumbercategory": "eaninfo_articlenumbercategory",
        "uom_weightunit": "weightunit",
        **_DIMENSIONS,
    },
)

TARGETS = (MATERIAL, SALES_ORG, UNIT)
