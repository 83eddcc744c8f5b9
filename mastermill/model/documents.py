"""Schema of a material document.

Every leaf field is a string, so codes such as ``08`` keep their leading zeros and a malformed
number never fails a file. Field names match the JSON; Spark resolves them case-insensitively
after parsing.
"""

from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

ENVELOPE_KEY = "materials"

# Documents in the same file that share this key are merged during staging.
DOCUMENT_KEY = ("materialid", "materialnumber", "source")
POOL_KEY = ("filename", *DOCUMENT_KEY)

# The key that identifies a material across deliveries, and their sort order in the archive.
MATERIAL_KEY = ("materialnumber", "source")
DELIVERY_ORDER = ("sent_at", "doc_id")

HIERARCHY_LEVELS = range(1, 7)


def _build_struct_type(string_fields: str = "", **children: DataType) -> StructType:
    fields = {**dict.fromkeys(string_fields.split(), StringType()), **children}
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _build_struct_array_type(string_fields: str, **children: DataType) -> ArrayType:
    return ArrayType(_build_struct_type(string_fields, **children))


# Staged header fields, in staging table column order.
GENERAL_FIELDS = (
    "baseUnitOfMeasure materialGroup materialGroupDescription materialGroupDescriptionLong "
    "materialType materialProductHierarchy materialRecordCreateDate materialRecordChangedDate "
    "division traitCode crossPlantMaterialStatus industryStandardDescription "
    "productionInspectionMemo deleted productGroup "
) + " ".join(
    f"productHierarchyLevel{n} productHierarchyLevel{n}Text" for n in HIERARCHY_LEVELS
)
DIMENSION_FIELDS = "weightUnit weightNet weightGross volume volumeUnit sizeDimensions"
LIFE_CYCLE_FIELDS = "globalCluster lifeCyclePhase"
PACKING_FIELDS = (
    "packagingCode quantityPerShippingUnit primaryPackagingMaterial "
    "unitOfMeasureForPrimaryPackaging uNCoding stackingFactor"
)
ATTRIBUTE_FIELDS = (
    "commercialName cropName cropCode brandName brandCode manufacturingName "
    "manufacturingTraitVersion lexiconProductPubkey businessGroup lineOfBusiness productName"
)

_AUDIT_RECORD = _build_struct_type("clientId userId time")

DOCUMENT = _build_struct_type(
    "materialId materialNumber source name",
    generalData=_build_struct_type(
        f"{GENERAL_FIELDS} markedForDeletion temperatureConditions"
    ),
    environment=_build_struct_type(
        "highlyViscous inBulkLiquid dangerousGoods unpackedGoodsNumber referencePackagingMaterial"
    ),
    dimensions=_build_struct_type(DIMENSION_FIELDS),
    companyData=_build_struct_type(
        "authorizationGroupPmd",
        general=_build_struct_type(f"{LIFE_CYCLE_FIELDS} successorMaterial"),
        reference=_build_struct_type("realSubstanceNumber registrationVersion"),
        segmentation=_build_struct_type(
            "thirdPartyActiveIngredient productSegmentation totalActiveIngredients"
        ),
        productLifeCycle=_build_struct_type(
            "gotoMarketDate lastProducedDate lastSalesDate"
        ),
        packing=_build_struct_type(PACKING_FIELDS),
    ),
    attributes=_build_struct_type(ATTRIBUTE_FIELDS),
    created=_AUDIT_RECORD,
    updated=_AUDIT_RECORD,
    deleted=_AUDIT_RECORD,
    registrations=_build_struct_array_type("country registrationNumber"),
    internationalArticles=_build_struct_array_type("unitOfMeasure articleNumber"),
    classifications=_build_struct_array_type(
        "name type status",
        longTexts=_build_struct_array_type("text language"),
        characteristics=_build_struct_array_type("name value description"),
    ),
    sales=_build_struct_array_type(
        "salesOrg",
        distributionChains=_build_struct_array_type(
            "distributionChannel materialGroupOne materialGroupTwo materialGroupThree "
            "materialGroupFour materialGroupFive deleted unitOfMeasure",
            salesTexts=_build_struct_array_type("text language lineNumber"),
        ),
    ),
    materialDescriptions=_build_struct_array_type("description language"),
    unitsOfMeasure=_build_struct_array_type(
        "alternateUnitOfMeasure conversionFactor category displayUnitOfMeasure "
        "lowerLevelUnitOfMeasure sortNumber leadingBatchUnitOfMeasure batchSpecificValuationInd "
        "unitOfMeasurementOfCharacteristic unitsOfMeasureUsage "
        "genericMaterialWithLogisticalVariants globalTradeItemNumberVariant volumeAfterNesting "
        "maxStackFactor capacityUsage",
        eanInfo=_build_struct_type("internationalArticleNumber articleNumberCategory"),
        volume=_build_struct_type("volume volumeUnit displayVolumeUnit"),
        weight=_build_struct_type("grossWeight weightUnit displayWeightUnit"),
        dimensions=_build_struct_type(
            "length width height unitOfDimension displayUnitOfDimension"
        ),
    ),
)
