"""Taking over an archive of one JSON file for each payload. All payloads are made up for the test."""

import json

from made_up_tables import at

from aeolus.plans.ingest import import_archive


def _store(folder, source, stamp, body):
    path = folder / source / "here" / "year=2025" / "month=03" / "day=10" / f"{stamp}.json"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body, encoding="utf-8")


def _hourly(*hours, value=1.5):
    return json.dumps({"hourly": {"time": [f"2025-03-10T{h:02d}:00" for h in hours], "temperature_2m": [value] * len(hours)}})


def test_files_are_catalogued_and_loaded_once(spark, tmp_path):
    files, tables = tmp_path / "files", str(tmp_path / "tables")
    _store(files, "hourly_feed", "20250310T060000Z", _hourly(4, 5))
    _store(files, "hourly_archive", "20250310T070000Z", _hourly(5, value=2.5))
    _store(files, "hourly_forecast", "20250310T060000Z", _hourly(*range(6, 14)))
    _store(files, "some-model", "20250310T060000Z", _hourly(6, 7, 7))
    _store(files, "current_feed", "20250310T061000Z", json.dumps({"dt": 1741586999, "main": {"temp": 3}}))
    _store(files, "hourly_feed", "20250310T080000Z", _hourly(6)[:-9])
    _store(files, "hourly_feed", "20250310T090000Z", "")  # empty, so no payload

    def stored(name):
        return sorted(map(repr, spark.read.parquet(f"{tables}/{name}").collect()))

    catalogue = {(r.source, r.ingested_at.hour): r for r in import_archive(spark, str(files), tables).collect()}
    assert {k: (r.target_table, r.parsed, r.n_rows) for k, r in catalogue.items()} == {
        ("hourly_feed", 6): ("observations", True, 2),
        ("hourly_archive", 7): ("observations", True, 1),
        ("hourly_forecast", 6): ("predictions", True, 6),
        ("some-model", 6): ("nwp_forecasts", True, 2),
        ("current_feed", 6): ("observations", True, 1),
        ("hourly_feed", 8): ("observations", False, 0),
    }
    assert catalogue["hourly_feed", 6].last_time == at(10, 5).replace(tzinfo=None)
    names = ("archive", "observations", "nwp_forecasts", "predictions")
    first = {name: stored(name) for name in names}
    assert {name: len(rows) for name, rows in first.items()} == {"archive": 6, "observations": 3, "nwp_forecasts": 2, "predictions": 6}
    assert any("temperature_c=2.5" in row for row in first["observations"])
    import_archive(spark, str(files), tables)
    assert {name: stored(name) for name in names} == first
