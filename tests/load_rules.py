"""Expected code lists, schemas and mappings for the load, defined independently of the library."""

from typing import NamedTuple

# The codes that the default market accepts.
CODES = {
    "sales_org": "IN01 IN07 IN09 IN81".split(),
    "channel": "91 84 27 50 80".split(),
    "class_name": "YCS_SMT YCS_BRAND_REPORT Z09_MATERIAL_IN SG_CORN CROP_CHEM_PRODUCTS".split(),
    "char_name": """YCS_BRAND YCS_SMT_BRAND_NAME Z09_IN_MATERIAL_GROUP SG_PACKAGESIZE SG_BRAND
        SG_ACRONYMNAME CROP_PRIMARY_PACKAGE_CONTENTS CROP_PRODUCT_NAME SG_PACKAGETYPE
        CROP_PRIMARY_PACKAGE_TYPE""".split(),
}
# The material groups of source 08 that are out of scope.
EXCLUDED_GROUPS = (
    "F0000014 F0000015 70141702 GS010 GI010 GU010 GFP50 GF010 GT010 GCP50".split()
)

_GENERAL_DATA = """baseunitofmeasure materialgroup materialgroupdescription
    materialgroupdescriptionlong materialtype materialproducthierarchy materialrecordcreatedate
    materialrecordchangeddate division traitcode crossplantmaterialstatus
    industrystandarddescription productioninspectionmemo deleted productgroup""".split()
_GENERAL_DATA += [
    f"producthierarchylevel{n}{suffix}" for n in range(1, 7) for suffix in ("", "text")
]
_DIMENSIONS = (
    "weightunit weightnet weightgross volume volumeunit sizedimensions".split()
)
_PACKING = """packagingcode quantitypershippingunit primarypackagingmaterial
    unitofmeasureforprimarypackaging uncoding stackingfactor""".split()
_ATTRIBUTES = """commercialname cropname cropcode brandname brandcode manufacturingname
    manufacturingtraitversion lexiconproductpubkey businessgroup lineofbusiness
    productname""".split()

# Maps each general staging column to its field path in the source document.
GENERAL_COLUMNS = {
    **{name: f"generaldata.{name}" for name in _GENERAL_DATA},
    **{f"dim_{name}": f"dimensions.{name}" for name in _DIMENSIONS},
    **{
        name: f"companydata.general.{name}"
        for name in ("globalcluster", "lifecyclephase")
    },
    **{name: f"companydata.packing.{name}" for name in _PACKING},
    **{name: f"attributes.{name}" for name in _ATTRIBUTES},
}
STAGE_COLUMNS = f"""materialid materialnumber source {" ".join(GENERAL_COLUMNS)}
    clsfic_name clsfic_type clsfic_status clsfic_char_name clsfic_char_value clsfic_char_desc
    salesorg distributionchannel materialgroupfive sales_text sales_language sales_uom
    material_desc material_language alternateunitofmeasure conversionfactor category
    displayunitofmeasure eaninfo_internationalarticlenumber eaninfo_articlenumbercategory
    uom_volume uom_volumeunit uom_displayvolumeunit grossweight weightunit displayweightunit
    businessownerapproved approvedformanualexclusion hybridvalue filename countrycode""".split()


class TargetMapping(NamedTuple):
    """Staging-to-target mapping of pass-through (``same``) and ``renamed`` columns."""

    key: list
    same: list
    renamed: dict
    updated: str = "last_updated_date"
    dates: tuple = ()
    placeholders: tuple = ()


_SALES_AREA = {
    "sales_org": "salesorg",
    "sales_distributionchannel": "distributionchannel",
    "sales_unitofmeasure": "sales_uom",
    "salestexts_text": "sales_text",
    "division": "division",
    "salestexts_language": "sales_language",
    "sales_materialgroupfive": "materialgroupfive",
}

TARGET_MAPPINGS = {
    "material": TargetMapping(
        key=["materialnumber", "source", "countrycode"],
        same=[name for name in _GENERAL_DATA if name != "division"]
        + """materialid materialnumber source globalcluster lifecyclephase brandcode hybridvalue
            approvedformanualexclusion businessownerapproved filename countrycode productname
            quantitypershippingunit businessgroup lineofbusiness packagingcode""".split(),
        renamed={
            "materialdescription": "material_desc",
            "packagesize": "unitofmeasureforprimarypackaging",
            "branddescription": "brandname",
        },
        updated="updateddate",
        dates=("materialrecordcreatedate", "materialrecordchangeddate"),
    ),
    "sales_org": TargetMapping(
        key=["materialnumber", "countrycode", *_SALES_AREA],
        same=["materialnumber", "filename", "countrycode"],
        renamed=_SALES_AREA,
        placeholders=tuple(_SALES_AREA),
    ),
    "unit": TargetMapping(
        key=["materialnumber", "alternateunitofmeasure", "countrycode"],
        same="""materialnumber alternateunitofmeasure conversionfactor category displayunitofmeasure
            uom_volume uom_volumeunit uom_displayvolumeunit grossweight displayweightunit filename
            countrycode""".split(),
        renamed={
            "internationalarticlenumber": "eaninfo_internationalarticlenumber",
            "articlenumbercategory": "eaninfo_articlenumbercategory",
            "uom_weightunit": "weightunit",
            **{f"dimensions_{name}": f"dim_{name}" for name in _DIMENSIONS},
        },
    ),
}
