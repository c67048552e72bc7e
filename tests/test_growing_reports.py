"""Reports that grow with runs and batches equal one over all posts, whatever breaks off in between."""

import pytest

from postlens.plans import  run_reports
from postlens.plans.analyses import REPORT_ANALYSES
from postlens.session import new_work_dir
from postlens.sources.messages import decode_lines
from postlens.sources.tables import read_table


def rows(table) -> list:
    return sorted(map(repr, table.collect()))


@pytest.fixture(scope="module")
def messages(spark, odd):
    return read_table(spark, odd, "messages").cache()


@pytest.fixture(scope="module")
def whole(messages):
    posts = decode_lines(messages).cache()
    return {name: rows(analysis(posts)) for name, analysis in REPORT_ANALYSES}


@pytest.fixture(scope="module")
def thirds(messages):
    runs = sorted(r.run_id for r in messages.select("run_id").distinct().collect())
    return [messages.where(messages.run_id.isin(runs[i::3])) for i in range(3)]


def test_runs_in_any_calls_give_the_whole_report(spark, messages, whole, thirds, monkeypatch):
    store = new_work_dir(spark, "test-growing")
    run_reports.add_runs(thirds[1], store)
    record = run_reports.record_call

    def break_off(*_):
        raise KeyboardInterrupt

    # All results of this call are written, but it ends before it is recorded.
    monkeypatch.setattr(run_reports, "record_call", break_off)
    with pytest.raises(KeyboardInterrupt):
        run_reports.add_runs(thirds[0].unionByName(thirds[1]), store)
    assert len(run_reports.last_call(spark, store).run_ids) == thirds[1].select("run_id").distinct().count()
    monkeypatch.setattr(run_reports, "record_call", record)
    run_reports.add_runs(thirds[0].unionByName(thirds[1]), store)
    found = run_reports.add_runs(messages, store)
    assert {name: rows(table) for name, table in found.items()} == whole
    before = run_reports.last_call(spark, store)
    run_reports.add_runs(messages, store)
    assert run_reports.last_call(spark, store) == before


def test_a_run_reported_again_replaces_only_its_own_results(spark, messages, thirds):
    out = new_work_dir(spark, "test-by-run")
    found = rows(run_reports.report_by_run(messages, out))
    assert rows(run_reports.report_by_run(thirds[0], out)) == found
