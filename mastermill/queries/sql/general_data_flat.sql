SELECT DISTINCT filename, materialid, materialnumber, source,
    generaldata.* EXCLUDE (markedfordeletion, temperatureconditions),
    dimensions.weightunit AS dim_weightunit, dimensions.weightnet AS dim_weightnet,
    dimensions.weightgross AS dim_weightgross, dimensions.volume AS dim_volume,
    dimensions.volumeunit AS dim_volumeunit, dimensions.sizedimensions AS dim_sizedimensions,
    companydata.general.globalcluster, companydata.general.lifecyclephase, packing.*, attributes.*
FROM (SELECT *, companydata.packing FROM material_docs)
