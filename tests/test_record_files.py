import gzip
from datetime import date

from stopboard.sources.departure_feed import RECORD_SCHEMA
from stopboard.sources.record_files import load_record_files
from stopboard.storage.store import STAGING
from tests.rows import values


def test_loads_json_objects_by_date_partition_and_preserves_rejected_lines(
    store, tmp_path
):
    # Synthetic files; some lines are intentionally malformed.
    files = {
        "2025-03-17/a.jsonl.gz": [
            '{"departureId": 1, "line": {"id": 4}}',
            "",
            " \t",
            '{"departureId": "2", "DepartureId": 2}\r',
            ' {"cut": ',
            "",
        ],
        "2025-03-18/b.jsonl.gz": ['[{"departureId": 3}]', '{"destination": "Södra"}'],
    }
    for name, lines in files.items():
        path = tmp_path / f"extract_date={name}"
        path.parent.mkdir()
        path.write_bytes(gzip.compress("\n".join(lines).encode()))

    records_table = store.table(STAGING, "records")
    rejected_table = store.table(STAGING, "rejected")
    # The first call simulates a crash after writing the rejected lines; the last checks that a rerun is idempotent.
    for target in (store.table(STAGING, "lost"), records_table, records_table):
        load_record_files(str(tmp_path), RECORD_SCHEMA, target, rejected_table)
    assert records_table.partition_column() == "extract_date"
    assert values(
        records_table.read(), "extract_date", "departure_id", "line__id", "destination"
    ) == [
        (date(2025, 3, 17), None, None, None),
        (date(2025, 3, 17), 1, 4, None),
        (date(2025, 3, 18), None, None, "Södra"),
    ]
    assert values(
        rejected_table.read(), "substring_index(file_name, '/', -1)", "line"
    ) == [
        ("a.jsonl.gz", ' {"cut": '),
        ("b.jsonl.gz", '[{"departureId": 3}]'),
    ]
