"""History files of single sites, with made-up channel names that need quoting."""

from __future__ import annotations

from gridcast.plans.ingest import import_site_files_to
from gridcast.sources.wide import LISTING_TASKS, read_site_files


def test_each_site_keeps_its_own_channels(spark, tmp_path):
    for site, text in {
        1: 'Date,tavg,"a,b","two\nlines",""\n2023-01-02,,1.5,,0.1\n2023-01-01,3.25,,2,7\n',
        2: 'Date,tavg,"say ""hi""",Küche\n2023-01-01,1,5,6\n',
    }.items():
        (tmp_path / "in" / f"site_id={site}").mkdir(parents=True)
        (tmp_path / "in" / f"site_id={site}" / "history.csv").write_text(text, encoding="utf-8")
    rows = import_site_files_to(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert {(r.site_id, r.channel, r.day.day): (r.wh, r.tavg) for r in rows} == {
        (1, "a,b", 2): (1.5, None),
        (1, "two\nlines", 2): (None, None),
        (1, "", 2): (0.1, None),
        (1, "a,b", 1): (None, 3.25),
        (1, "two\nlines", 1): (2.0, 3.25),
        (1, "", 1): (7.0, 3.25),
        (2, 'say "hi"', 1): (5.0, 1.0),
        (2, "Küche", 1): (6.0, 1.0),
    }


def test_site_folders_are_listed_by_few_tasks(spark, tmp_path):
    for site in range(40):
        (tmp_path / f"site_id={site}").mkdir()
        (tmp_path / f"site_id={site}" / "history.csv").write_text("Date,tavg,fridge\n2023-01-01,1,5\n", encoding="utf-8")
    context = spark.sparkContext
    before = spark.conf.get(LISTING_TASKS)
    context.setJobGroup(group := str(tmp_path), "list site folders")
    try:
        rows = read_site_files(spark, str(tmp_path))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [stage for job in status.getJobIdsForGroup(group) for stage in status.getJobInfo(job).stageIds]
    assert stages and all(status.getStageInfo(stage).numTasks <= context.defaultParallelism for stage in stages)
    assert rows.count() == 40 and spark.conf.get(LISTING_TASKS) == before
