"""Tests for raw text ingestion. The malformed lines are synthetic."""

import gzip

import pytest

from corate.plans import ingest
from corate.sources import files
from corate.sources.files import InputError
from corate.sources.lines import SONG_RATINGS, read_lines
from corate.sources.store import TableStore
from tests.support import SimulatedInterruption, query_duckdb, collect_sorted_rows


def test_text_lines_are_numbered_across_splits_and_files(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 1501)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:1000]) + "\n")
    (tmp_path / "b.txt.gz").write_bytes(
        gzip.compress("\r\n".join(lines[1000:]).encode())
    )
    assert collect_sorted_rows(
        read_lines(spark, str(tmp_path), SONG_RATINGS).lines, "line_no", "line"
    ) == list(enumerate(lines, 1))


def test_every_line_is_either_loaded_or_quarantined(spark, tmp_path, caplog):
    (tmp_path / "part-1").write_text(
        "007|Sóng |+4|x|y\nu1|s1\n|| .5\nu1|s1|NaN\n\n", encoding="utf-8"
    )
    loaded_df = ingest.ingest_song_ratings(
        spark, f"{tmp_path}/part-*", f"{tmp_path}/out"
    )

    assert collect_sorted_rows(loaded_df) == [
        (1, "007", "Sóng ", 4.0),
        (3, "", "", 0.5),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/ratings")
    ) == collect_sorted_rows(loaded_df)
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine/song_rating_lines")
    assert collect_sorted_rows(quarantined_df, "line_no", "line", "reason") == [
        (2, "u1|s1", "too_few_fields"),
        (4, "u1|s1|NaN", "bad_rating"),
        (5, "", "blank"),
    ]
    assert "skipped 3 malformed lines" in caplog.text


def test_catalog_keeps_last_title_per_item(spark, tmp_path):
    (tmp_path / "movies.dat").write_text(
        '1::Old::Drama\n2::"Café": Two\n01::New \n1\n', encoding="utf-8"
    )
    assert collect_sorted_rows(ingest.ingest_catalog(spark, str(tmp_path))) == [
        (1, "New"),
        (2, '"Café": Two'),
    ]


@pytest.mark.parametrize(
    ("job", "good_line"),
    [
        (ingest.ingest_song_ratings, "u|s|4"),
        (ingest.ingest_movie_ratings, "1::2::4::0"),
        (ingest.ingest_personal_ratings, "1::2::4::0"),
        (ingest.ingest_catalog, "1::Title"),
    ],
)
def test_strict_mode_reports_first_malformed_line_and_writes_nothing(
    spark, tmp_path, job, good_line
):
    (tmp_path / "input").write_text(f"{good_line}\nbroken\n\n")
    with pytest.raises(InputError, match="line 2: too_few_fields"):
        job(spark, f"{tmp_path}/input", f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()


def test_strict_mode_accepts_a_clean_file(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text("1::2::4::-3\n")
    assert collect_sorted_rows(
        ingest.ingest_movie_ratings(spark, str(tmp_path), strict=True)
    ) == [(1, 1, 2, 4.0, -3)]


def test_rejects_missing_personal_ratings_file(spark, tmp_path):
    with pytest.raises(InputError, match="personal"):
        ingest.ingest_personal_ratings(spark, str(tmp_path))


def test_rejects_personal_ratings_file_without_positive_rating(spark, tmp_path):
    (tmp_path / "personal.dat").write_text("0::1::0::5\n0::2::-1::5\n0::3::4::never\n")
    with pytest.raises(InputError, match="no rating above 0"):
        ingest.ingest_personal_ratings(spark, str(tmp_path))


def test_report_preserves_malformed_lines(spark, awkward_dir, tmp_path):
    ingest.malformed_line_report(spark, awkward_dir, str(tmp_path))
    report_df = spark.read.parquet(f"{tmp_path}/malformed_lines").filter(
        "source = 'song_rating_lines'"
    )
    source_lines = query_duckdb(awkward_dir, "FROM song_rating_lines").itertuples(
        index=False, name=None
    )
    assert (
        set()
        < set(collect_sorted_rows(report_df, "line_no", "line"))
        < set(source_lines)
    )


def test_existing_output_is_not_overwritten(spark, tmp_path):
    (tmp_path / "ratings.txt").write_text("u|s|4\n")
    existing_file = tmp_path / "out" / "ratings" / "earlier"
    existing_file.parent.mkdir(parents=True)
    existing_file.touch()
    with pytest.raises(Exception, match="already exists"):
        ingest.ingest_song_ratings(spark, str(tmp_path), f"{tmp_path}/out")
    assert existing_file.exists()


def test_interrupted_job_retries_idempotently_and_rejects_conflicting_output(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "ratings.txt").write_text("u|s|4\nbroken\n")
    original_publish = files.publish

    def interrupt_ratings_publish(session, staging_path, path):
        if "/out/ratings/" in path:
            raise SimulatedInterruption
        original_publish(session, staging_path, path)

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(files, "publish", interrupt_ratings_publish)
        ingest.ingest_song_ratings(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out" / "ratings").exists()
    for _ in range(2):
        assert collect_sorted_rows(
            ingest.ingest_song_ratings(spark, str(tmp_path), f"{tmp_path}/out")
        ) == [(1, "u", "s", 4.0)]

    (tmp_path / "ratings.txt").write_text("u|s|5\nbroken\n")
    with pytest.raises(FileExistsError):
        ingest.ingest_song_ratings(spark, str(tmp_path), f"{tmp_path}/out")


def test_incremental_ingest_loads_each_file_exactly_once(
    spark, tmp_path, stop_at_commit
):
    input_dir = tmp_path / "in box"
    store = TableStore(spark, f"{tmp_path}/store")
    input_dir.mkdir()
    for name, text in {
        "z +é%41": "a|x|1\n\na|x|1\n",
        "_SUCCESS": "no|no|1\n",
        ".hidden": "no|no|1\n",
    }.items():
        (input_dir / name).write_text(text)
    ingest.ingest_rating_folder(spark, str(input_dir), store.path)

    (input_dir / "b").write_text("broken\nb|y|2\n")
    with pytest.raises(InputError, match="b, line 1: too_few_fields"):
        ingest.ingest_rating_folder(spark, str(input_dir), store.path, strict=True)
    stop_at_commit(1)
    with pytest.raises(SimulatedInterruption):
        ingest.ingest_rating_folder(spark, str(input_dir), store.path)
    for _ in range(2):
        assert collect_sorted_rows(
            ingest.ingest_rating_folder(spark, str(input_dir), store.path)
        ) == [
            ("b", 2, 2, "b", "y", 2.0),
            ("z +é%41", 1, 1, "a", "x", 1.0),
            ("z +é%41", 3, 1, "a", "x", 1.0),
        ]
    assert len(store.batches()) == 2
    assert collect_sorted_rows(
        store.read("ledger"), "file_name", "n_good", "n_malformed"
    ) == [("b", 1, 1), ("z +é%41", 2, 1)]
    assert collect_sorted_rows(store.read("quarantine"), "file_name", "file_line") == [
        ("b", 1),
        ("z +é%41", 2),
    ]

    (input_dir / "b").write_text("broken\nb|y|2\nb|z|3\n")
    with pytest.raises(InputError, match="has changed"):
        ingest.ingest_rating_folder(spark, str(input_dir), store.path)
