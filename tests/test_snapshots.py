"""Published index versions, and ids of text lines, on small tables made up here."""

from datetime import datetime

import pytest

from jacquard.operators import snapshots as sn
from jacquard.operators.search import prefix_select, prepare_requests
from jacquard.plans import maintenance_jobs
from jacquard.sources.records import read_text_corpus

ROWS = [(1, "graph of words", 2020, 2020), (1, "graph of trees", 2021, 2021), (2, "Deep nets", 2021, 2021), (2, "late version", 2019, 2022),
        (3, None, 2020, 2020), (3, "shown at last", 2022, 2022), (4, "gone later on", 2020, 2020), (4, None, 2022, 2022), (4, None, 2022, 2022)]


def signatures(title):
    words = sorted(set((title or "").lower().split()))
    return words[:len(words) - -(-6 * len(words) // 10) + 1] if words else []


def postings(year):
    newest = {}
    for rec, title, modified, delivered in ROWS:
        if delivered <= year:
            newest[rec] = max(newest.get(rec, (0, 0, "")), (modified, delivered, title or ""))
    return {(sig, rec) for rec, (_, _, title) in newest.items() for sig in signatures(title)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("bib"))
    rows = [(rec, "article", title, datetime(modified, 3, 1), datetime(delivered, 12, 31, 23, 59)) for rec, title, modified, delivered in ROWS]
    spark.createDataFrame(rows, "rec_id long, kind string, title string, modified_at timestamp, delivered_at timestamp").write.parquet(f"{path}/bib_records.parquet")
    return path


def test_yearly_snapshots(spark, folder, tmp_path, monkeypatch):
    out = str(tmp_path / "snapshots")
    write = sn.write_index
    calls = []

    def interrupted(index, path):
        calls.append(path)
        if len(calls) == 2:
            write(index, path)
            raise RuntimeError("interrupted")
        return write(index, path)
    monkeypatch.setattr(sn, "write_index", interrupted)
    with pytest.raises(RuntimeError):
        maintenance_jobs.index_snapshots(spark, folder, out)
    assert sn.IndexSnapshots(spark, out).names() == ["2020"]
    got = sorted(map(tuple, maintenance_jobs.index_snapshots(spark, folder, out).collect()))
    want, before = [], set()
    for year in (2020, 2021, 2022):
        now = postings(year)
        want += [(year, *p, "added") for p in now - before] + [(year, *p, "removed") for p in before - now]
        before = now
    assert got == sorted(want)
    assert len(calls) == 4 and sorted(map(tuple, maintenance_jobs.index_snapshots(spark, folder, out).collect())) == got and len(calls) == 4
    requests = prepare_requests(spark.createDataFrame([(1, "words of graph", 0.9)], "request_id long, query string, tau double"))
    found = [prefix_select(sn.IndexSnapshots(spark, out).read(year), requests).count() for year in ("2020", "2021")]
    assert found == [1, 0]


def test_line_ids_do_not_depend_on_splits(spark, tmp_path):
    lines = ["a", "b", "a", "", "a", "c c"]
    (tmp_path / "one").write_text("\n".join(lines))
    (tmp_path / "two").mkdir()
    for i, line in enumerate(reversed(lines)):
        (tmp_path / "two" / f"{i}.txt").write_text(line + "\n")
    one, two = ({(r["rec_id"], r["text"]) for r in read_text_corpus(spark, str(tmp_path / x)).collect()} for x in ("one", "two"))
    assert one == two and len({i for i, _ in one}) == len(lines)
