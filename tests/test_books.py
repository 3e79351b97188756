import pytest

from ledgermatch.operators.ordering import slice_by, with_global_row_number
from ledgermatch.schemas import ID, LEGS, TEXT, Table
from ledgermatch.sources import scratch
from ledgermatch.sources.books import Books, append, remove, replace, upsert
from ledgermatch.sources.folders import Location
from tests.support import collect_by_key

NOTES = Table("notes", {"id": ID, "text": TEXT}, key=("id",))


@pytest.fixture
def books(spark, tmp_path):
    return Books(spark, tmp_path)


@pytest.fixture
def notes(spark):
    return lambda rows: spark.createDataFrame(rows.items(), NOTES.ddl)


def stored(books) -> dict:
    return collect_by_key(
        Books(books.spark, books.folder.path).read(NOTES), "id", "text"
    )


def test_read_returns_latest_row_per_key_and_excludes_deleted_rows(books, notes):
    books.commit("one", append(NOTES, notes({1: "a", 2: "a", 5: "a", None: "a"})))
    books.commit("two", upsert(NOTES, notes({2: "z", 3: "z", None: "z"})))
    books.commit("three", upsert(NOTES, notes({3: "c", None: None})))
    books.commit("four", append(NOTES, notes({4: "d"})))
    books.commit("five", remove(NOTES, notes({5: None, 6: None})))
    assert (
        stored(books) == {1: "a", 2: "z", 3: "c", 4: "d", None: None}
        and books.last_id(NOTES) == 4
    )


def test_upsert_rewrites_only_files_with_changed_rows(spark, notes, tmp_path_factory):
    books = Books(spark, tmp_path_factory.mktemp("100% my books"))
    books.commit("old", append(NOTES, notes({1: "a", 2: "a"}).coalesce(1)))
    untouched_files = set(books.read(NOTES).inputFiles())
    books.commit("recent", append(NOTES, notes({3: "a", 4: "a"}).coalesce(1)))
    files_before = set(books.read(NOTES).inputFiles())
    books.commit("change", upsert(NOTES, notes({3: "b"})))
    assert files_before & set(books.read(NOTES).inputFiles()) == untouched_files
    assert stored(books) == {1: "a", 2: "a", 3: "b", 4: "a"}


def test_large_upsert_does_not_broadcast_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.maxBroadcastTableSize", "64m")
    books = Books(session, tmp_path)
    books.commit(
        "old", append(NOTES, session.range(1_600_000).selectExpr("id", "'old' AS text"))
    )
    books.commit(
        "new", upsert(NOTES, session.range(1_500_000).selectExpr("id", "'new' AS text"))
    )
    assert collect_by_key(
        books.read(NOTES).groupBy("text").count(), "text", "count"
    ) == {"old": 100_000, "new": 1_500_000}


def test_opening_books_does_not_change_session_config(spark, tmp_path):
    session = spark.newSession()
    conf_before = session.conf.getAll
    Books(session, tmp_path)
    assert session.conf.getAll == conf_before


def test_scratch_scope_cleans_up_ranking_and_slicing_files(spark):
    with scratch.scope(spark):
        files = [
            *with_global_row_number(spark.range(9), ["id"], "rank").inputFiles(),
            *slice_by(spark.range(9), ["id"]).inputFiles(),
        ]
    assert len(files) >= 2 and not any(Location(spark, file).exists() for file in files)


def test_run_is_not_visible_until_committed(books, notes):
    books.commit("old", append(NOTES, notes({1: "old"})))
    run = books.begin("new")
    run.write(replace(NOTES, notes({2: "new"})))
    assert stored(books) == {1: "old"} and not books.has_run("new")
    run.commit()
    assert stored(books) == {2: "new"} and books.has_run("new")


def test_only_first_concurrent_commit_succeeds(books, notes):
    slow_run = Books(books.spark, books.folder.path).begin("slow")
    slow_run.write(append(NOTES, notes({1: "slow"})))
    books.commit("quick", append(NOTES, notes({1: "quick"})))
    with pytest.raises(FileExistsError):
        slow_run.commit()
    assert stored(books) == {1: "quick"}


def test_modifying_copy_does_not_affect_original(books, notes, tmp_path_factory):
    books.commit("first", append(NOTES, notes({1: "original"})))
    copy = books.copy_to(tmp_path_factory.mktemp("copy"))
    copy.commit("second", upsert(NOTES, notes({1: "changed"})))
    assert (stored(books), stored(copy)) == ({1: "original"}, {1: "changed"})


def test_books_can_be_moved(books, notes, tmp_path, tmp_path_factory):
    books.commit("first", append(NOTES, notes({1: "kept", 2: "old"})))
    books.commit("second", upsert(NOTES, notes({2: "new"})))
    new_path = tmp_path.rename(tmp_path_factory.mktemp("elsewhere") / "the books")
    assert stored(Books(books.spark, new_path)) == {1: "kept", 2: "new"}


def test_missing_ledger_or_folder_raises_file_not_found(books, tmp_path):
    assert stored(books) == {}
    with pytest.raises(FileNotFoundError):
        books.read(LEGS)
    with pytest.raises(FileNotFoundError):
        Books(books.spark, tmp_path / "absent")


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def create_scratch_file():
        return Location(
            spark, scratch.materialize(spark.range(3)).inputFiles()[0]
        ).absolute()

    outer_file = create_scratch_file()
    with scratch.scope(spark):
        scoped_file = create_scratch_file()
    assert outer_file.exists() and not scoped_file.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        file.path.startswith(Location(spark, checkpoint_dir).absolute().path)
        for file in (outer_file, scoped_file)
    )
