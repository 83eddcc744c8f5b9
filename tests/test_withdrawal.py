from datetime import date

from mastermill.jobs.folder_load import load_folder
from mastermill.jobs.withdrawal import rollback_files
from mastermill.model.targets import MATERIAL, UNIT
from tests.helpers import (
    make_material_with_description,
    create_df,
    write_landing_file,
    collect_sorted_tuples,
)

LOAD_DATE = date(2025, 1, 15)


def test_successive_rollbacks_do_not_restore_rolled_back_files(spark, store, tmp_path):
    def run_rollback(*filenames):
        snapshot = rollback_files(
            store, create_df(spark, zip(filenames), "filename STRING")
        )
        return (
            collect_sorted_tuples(snapshot.read(MATERIAL.table), "materialdescription"),
            snapshot.version,
        )

    assert rollback_files(store, create_df(spark, [], "filename STRING")).version == 0
    for batch in ("ab", "c"):
        for name in batch:
            write_landing_file(
                tmp_path / "in",
                f"{name}.json",
                make_material_with_description("1", name, unitsOfMeasure=None),
            )
        load_folder(spark, str(tmp_path / "in"), store.root, LOAD_DATE)

    assert run_rollback("b.json") == ([("c",)], 3)
    assert run_rollback("b.json", "never loaded.json") == ([("c",)], 3)
    assert run_rollback("c.json") == ([("a",)], 4)
    assert collect_sorted_tuples(store.read(UNIT.table), "filename") == [("a.json",)]
