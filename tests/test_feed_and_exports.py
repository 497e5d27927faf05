"""The producers' feed files, the daily history, the pruned report, the log import and the saved classifier."""

from __future__ import annotations

import csv
import io
from pathlib import Path

import pytest
from rowcheck import assert_same_rows

from threatlens.plans import dashboard
from threatlens.plans.consolidation import write_consolidated
from threatlens.schemas import FEED_COLUMNS

# Made-up feed files: short and long records, both line ends, quotes, backslashes, line breaks and bad values.
SHORT = ",".join(FEED_COLUMNS[:8]) + "\n"
LONG = ",".join(FEED_COLUMNS) + "\r\n"
FILES = {
    "short.csv": SHORT + '2026-12-01 10:00:00,DDoS,7,"Korea, South",IT,1.5,Success,30\n2026-12-01 10:00:01,"a ""b"" \\",x,,,,"",4\n',
    "long.csv": LONG + '2026-12-01T10:00:00,DDoS,7,UK,IT,nope,Detected,0,1.1.1.1,,TCP,custom,"two\r\nlines"\r\n',
    "mixed.csv": SHORT + "2026-12-01 10:00:00,DDoS,7,UK,IT,1.5,Success,30\n2026-02-30 10:00:00,DDoS,7,UK,IT,1.5,Detected,0,\\N, b ,TCP,custom,end\r\n"
                 + "2026-12-01 10:00:00,DDoS,7,UK,IT,1.5,Success,30\n",
    "empty.csv": LONG,
}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (dashboard.archive_live_feed_job, dashboard.ARCHIVE_LIVE_FEED_SQL),
    (dashboard.partition_pruned_reports_job, dashboard.PARTITION_PRUNED_REPORTS_SQL),
], ids=["daily history", "pruned report"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql, ordered=False)


def test_the_report_opens_no_folder_outside_its_selection(spark, sf001, tmp_path):
    written = write_consolidated(spark, sf001, str(tmp_path / "table"))
    wanted = sorted(dashboard.pruned_report(spark, written.path, (2020, 2022), ["DDoS"]).collect())
    for file in Path(written.path).rglob("*.parquet"):
        year = int(file.parent.name.split("=")[1]) if file.parent.name[-1].isdigit() else 0
        if "Attack_Type=DDoS/" not in str(file) or not 2020 <= year <= 2022:
            file.write_bytes(b"not a table")
            file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    assert sorted(dashboard.pruned_report(spark, written.path, (2020, 2022), ["DDoS"]).collect()) == wanted
    with pytest.raises(Exception, match="(?i)parquet"):
        dashboard.pruned_report(spark, written.path, (2019, 2022), ["DDoS"]).collect()
