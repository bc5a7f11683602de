"""Tables that jobs store to read them many times. All rows are made up here."""

import glob
from datetime import datetime

from jacquard.plans import search_jobs

DAY = datetime(2024, 1, 1)


def test_requests_are_tokenized_once(spark, tmp_path):
    spark.createDataFrame([(1, "One, two", None, "scan"), (2, None, 0.5, "scan")],
                          "request_id long, query string, tau double, method string").write.parquet(f"{tmp_path}/search_requests.parquet")
    requests = search_jobs.load_requests(spark, str(tmp_path))
    assert {(r["request_id"], r["tau"], r["q_n"]) for r in requests.collect()} == {(1, 0.8, 2), (2, 0.5, 0)}
    assert not any("search_requests.parquet" in f for f in requests.inputFiles())
