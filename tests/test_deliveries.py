"""Test incremental discovery and ingestion of new files in a directory, with a ledger of any size."""

import pytest

from corate.plans import ingest
from corate.sources.store import TableStore
from corate.sources.tables import FILES_PER_BATCH_SETTING
from tests.support import SimulatedInterruption, collect_sorted_rows


def test_ingests_files_in_bounded_batches_under_one_load_number(
    spark, tmp_path, configure, stop_at_commit
):
    configure(FILES_PER_BATCH_SETTING, 2)
    input_dir = tmp_path / "inbox"
    store = TableStore(spark, f"{tmp_path}/store")
    input_dir.mkdir()
    assert ingest.ingest_rating_folder(spark, str(input_dir), store.path).isEmpty()

    file_names = ["*", "a[1]", "a1", "{b,c}", "d\\?"]
    for name in file_names:
        (input_dir / name).write_text(f"broken\n{name}|s|4\n")
    stop_at_commit(2)
    with pytest.raises(SimulatedInterruption):
        ingest.ingest_rating_folder(spark, str(input_dir), store.path)
    assert store.read("ledger").count() == store.read("ratings").count() == 2
    ingest.ingest_rating_folder(spark, str(input_dir), store.path)
    (input_dir / "0").write_text("0|s|4\n")

    ingested_df = ingest.ingest_rating_folder(spark, str(input_dir), store.path)
    assert collect_sorted_rows(ingested_df) == sorted(
        [
            ("0", 1, 3, "0", "s", 4.0),
            *((name, 2, 2, name, "s", 4.0) for name in file_names),
        ]
    )
    assert collect_sorted_rows(
        store.read("quarantine"), "file_name", "file_line"
    ) == sorted((name, 1) for name in file_names)
    assert len(store.batches()) == 5


@pytest.mark.parametrize(
    "job", [ingest.ingest_rating_folder, ingest.ingest_song_ratings]
)
def test_ingested_ratings_are_written_once(spark, tmp_path, configure, opened, job):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "lines").write_text(
        "".join(f"u{n}|s|4\n" for n in range(1, 1001))
    )
    ingested_df = job(spark, f"{tmp_path}/inbox", f"{tmp_path}/out")
    line_number_col = "line_no" if "line_no" in ingested_df.columns else "file_line"
    assert collect_sorted_rows(ingested_df, line_number_col, "user_id") == [
        (n, f"u{n}") for n in range(1, 1001)
    ]
    rating_files = {path for path in opened if b"user_id" in path.read_bytes()}
    assert len(rating_files) == len(ingested_df.inputFiles())
