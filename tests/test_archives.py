"""History archives, made up for the tests, with damaged files among them."""

import datetime
import zipfile

from carefabric.sources.archives import read_registry_archive

HEADER = "a;b;c;d;e;f;g;h;i\r\n"
LINES = ['010000024;010780054;"CH ""Nord""; Bourg";NA;RUE; des  Lilas ;01000 BOURG;2004-01-31;', "2A0000014;;é;1;;;;no date;2006-02-30", ";;;;;;;;"]


def test_years_load_side_by_side_and_damage_is_reported(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "one.zip", "w") as archive:
        archive.writestr("history/etalab-2004.csv", (HEADER + "\r\n".join(LINES) + "\r\n").encode("latin-1"))
        archive.writestr("etalab-2005.csv", HEADER + "\n" + LINES[0])
        archive.writestr("readme.txt", "x")
        archive.writestr("nameless.csv", HEADER + LINES[0])
    with zipfile.ZipFile(tmp_path / "two.ZIP", "w") as archive:
        archive.writestr("etalab-2006.csv", HEADER + LINES[0] * 50)
        archive.writestr("etalab-2007.csv", HEADER)
    damaged = (tmp_path / "two.ZIP").read_bytes().replace(b"Bourg", b"Burg!", 1)
    (tmp_path / "two.ZIP").write_bytes(damaged)
    (tmp_path / "three.zip").write_bytes(b"no archive")
    records, unreadable = read_registry_archive(spark, str(tmp_path))
    day = datetime.date(2004, 1, 31)
    first = ("010000024", "010780054", 'CH "Nord"; Bourg', None, "RUE", " des  Lilas ", "01000 BOURG", day, None)
    assert {tuple(r) for r in records.collect()} == {
        (2004, 1, *first), (2004, 2, "2A0000014", None, "é", "1", None, None, None, None, None), (2004, 3, *[None] * 9), (2005, 1, *first)}
    assert {(r["archive"].rpartition("/")[2], r["file"], r["reason"].partition(":")[0]) for r in unreadable.collect()} == {
        ("one.zip", "nameless.csv", "no year in the file's name"), ("two.ZIP", "etalab-2006.csv", "unreadable file"), ("three.zip", None, "unreadable archive")}
    records, unreadable = read_registry_archive(spark, str(tmp_path / "one.zip"))
    assert records.rdd.getNumPartitions() >= 1 and records.count() == 4 and unreadable.count() == 1
