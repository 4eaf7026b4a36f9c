from unittest.mock import patch

import pytest

from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    reopen_warehouse,
    stopping_after,
)
from tillhouse.loads import order_files
from tillhouse.loads.order_files import (
    IMPORTED_ORDERS,
    REJECTED_ORDERS,
    import_order_files,
    get_import_outcomes,
)

CSV_HEADER = "row_id,order_id,customer_id,order_ts,status\n"
# Synthetic export: all rows except the first two are deliberately invalid.
CSV_BODY = """\
1, 007 ,5,2024-05-07T09:30:00.25, paid
2,7,5,2024-02-29,new
3,17.0,5,2024-05-07,paid
4,8,9223372036854775808,2023-02-29,paid
5,9,5,2024-05-07 24:00:00,paid
6,10,5,2024-05-07,"paid, see ""note""
below"
"""


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "monday.csv").write_text(CSV_HEADER + CSV_BODY)
    return export_dir


def test_valid_rows_are_cast_and_rejected_rows_keep_raw_values(warehouse, exports):
    import_order_files(warehouse, str(exports))
    valid_rows = [(7, 5, "2024-05-07 09:30", "paid", 1), (7, 5, "2024-02-29", "new", 2)]
    assert_rows_equal(warehouse.read(IMPORTED_ORDERS), valid_rows)
    assert_rows_equal(
        warehouse.read(REJECTED_ORDERS),
        [
            (3, "17.0", "5", "2024-05-07", "paid", "order_id"),
            (4, "8", "9223372036854775808", "2023-02-29", "paid", "customer_id"),
            (5, "9", "5", "2024-05-07 24:00:00", "paid", "order_ts"),
            (6, "10", "5", "2024-05-07", 'paid, see "note"\nbelow', "status"),
        ],
    )


def test_reimport_adds_only_new_rows(warehouse, exports):
    import_order_files(warehouse, str(exports))
    (exports / "tuesday.csv").write_text(
        CSV_HEADER + "7,11,5,2024-05-08,new\n8,,5,2024-05-08,new\n"
    )
    import_order_files(warehouse, str(exports))
    assert_rows_equal(
        get_import_outcomes(warehouse).select("row_id"),
        [(row_id,) for row_id in range(1, 9)],
    )


def test_reimport_skips_processed_files(warehouse, exports):
    import_order_files(warehouse, str(exports))
    with patch.object(
        order_files, "read_order_files", wraps=order_files.read_order_files
    ) as read_spy:
        import_order_files(warehouse, str(exports))
    assert (
        read_spy.call_args.args[1] == [] and get_import_outcomes(warehouse).count() == 6
    )


@pytest.mark.parametrize("publications", [2, 3])
def test_import_handles_corrections_conflicts_and_empty_strings_after_crash(
    warehouse, exports, publications
):
    import_order_files(warehouse, str(exports))
    next_csv_body = '3,17,5,2024-05-07,paid\n2,99,5,2024-02-29,new\n1,7,5,2024-05-07 09:30:00,paid\n7,"",,2024-05-08,new\n'
    (exports / "tuesday.csv").write_text(CSV_HEADER + next_csv_body)
    with stopping_after(publications), pytest.raises(SimulatedCrash):
        import_order_files(warehouse, str(exports))
    import_order_files(reopen_warehouse(warehouse), str(exports))
    assert_rows_equal(
        warehouse.read(IMPORTED_ORDERS).select("row_id", "order_id"),
        [(1, 7), (2, 7), (3, 17)],
    )
    assert_rows_equal(
        warehouse.read(order_files.CONFLICTING_ORDERS),
        [(2, "99", "5", "2024-02-29", "new")],
    )
    quarantined_df = warehouse.read(REJECTED_ORDERS).filter("row_id NOT IN (4, 5, 6)")
    assert_rows_equal(quarantined_df, [(7, "", None, "2024-05-08", "new", "order_id")])


@pytest.mark.parametrize(
    "text",
    ["row_id,customer_id,order_id,order_ts,status\n" + CSV_BODY, CSV_HEADER + "9,1"],
)
def test_header_mismatch_or_truncated_row_aborts_import(warehouse, exports, text):
    (exports / "broken.csv").write_text(text)
    with pytest.raises(Exception, match="broken.csv"):
        import_order_files(warehouse, str(exports))
    assert not warehouse.table(IMPORTED_ORDERS).exists()
