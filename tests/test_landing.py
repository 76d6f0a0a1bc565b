"""Tests for source ingestion. The server address, password and all rows are synthetic."""

import json

import pytest
from pyspark.sql import DataFrameReader

from muster import queries
from muster.jobs.landing import land_chat_export, land_hand_kept_lists
from muster.plans.awards.ledger import unpivot_ledger
from muster.sources import tables
from tests.rows import day
from tests.support import make_df, to_sorted_tuples, write_table


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


@pytest.fixture
def asked(spark, monkeypatch):
    """Mock the JDBC reader and record each read. Report IDs start at 0 in every region."""
    reads = {}

    def fake_jdbc(_reader, url, table, properties):
        reads[table] = properties
        if "information_schema" in table:
            db_names = [("club_a",), ("club_b",), ("club_empty",), ("clubhouse",)]
            return make_df(spark, db_names, "db_name string")
        string_columns = "AO Q CoQ PAX fngs user_id ao_id q_user_id".split()
        return spark.range(0 if "empty" in table else 2).selectExpr(
            *(f"'ao-hill' AS {column}" for column in string_columns),
            *(
                f"id AS {column}"
                for column in ("backblast_id", "pax_count", "fng_count")
            ),
            *(
                f"'2021-03-02 06:00' AS {column}"
                for column in ("posted_at", "recorded_at")
            ),
            f"'Q: <@{table[:6]}>\\n' AS backblast",
            "if(id = 0, '2021-03-01', 'soon') AS Date",
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    return reads


def test_chat_export_pages_load_into_member_and_channel_tables(spark, tmp_path, out):
    ann = {
        "id": "ann",
        "real_name": "Ann Ek",
        "tz": "UTC",
        "profile": {"display_name": ""},
    }
    pages = {
        "members/region=club_a/1.json": {"ok": True, "members": [ann]},
        "members/region=club_a/2.json": {
            "members": [{"id": "bob", "deleted": True}, ann]
        },
        "members/region=club_b/1.json": {"members": []},
        "channels/region=club_b/1.json": {
            "channels": [{"id": "C1", "name": "ao-hill"}]
        },
    }
    for name, payload in pages.items():
        write(tmp_path / name, json.dumps(payload, indent=2))
    for _ in range(2):
        land_chat_export(spark, str(tmp_path), out)
    write(
        tmp_path / "members/region=club_a/3.json",
        json.dumps({"members": [{"id": "unseen"}]}),
    )
    for invalid_page in (
        '{"channels": [{"id": "C2"',
        '{"ok": false, "error": "busy"}',
        "",
    ):
        write(tmp_path / "channels/region=club_b/2.json", invalid_page)
        with pytest.raises(Exception, match="channels"):
            land_chat_export(spark, str(tmp_path), out)
    flattened_df = tables.MEMBERS.read(spark, out).select("member", "display_name")
    assert to_sorted_tuples(flattened_df) == [("Ann Ek", ""), (None, None)]
    directory_df = queries.member_directory(spark, out)
    members_df = directory_df.select("member_id", "region", "member", "deleted")
    assert to_sorted_tuples(members_df) == [
        ("ann", "club_a", "Ann Ek", None),
        ("bob", "club_a", None, True),
    ]
    assert to_sorted_tuples(tables.CHANNELS.read(spark, out)) == [
        ("C1", "club_b", "ao-hill", None)
    ]


def test_manual_csv_columns_are_matched_by_header(spark, tmp_path, out):
    csv_contents = {
        "site_qs": 'region,user_id,AO,site_q\r\nclub_a,lee,"ao-hill","Lee, ""the"" Q"\r\n',
        "achievement_list": "code,name,verb\nzeal,Zeal,trying\nace,Ace,\n",
        "q_fixes": "pax,region,bd_date\nAnn,club_a,2022-01-05\nBo,club_a,soon\n",
        "awarded_table": "pax_id,6_pack_awarded,note,ace_awarded\nann,True,x,\nbob,False,,true\n",
    }
    for name, text in csv_contents.items():
        write(tmp_path / f"{name}.csv", text)
    for _ in range(2):
        land_hand_kept_lists(spark, str(tmp_path), out)
    write(tmp_path / "site_qs.csv", "region,user_id,ao,site_q\n")
    for invalid_csv in (
        "member,ace_awarded\nann,True\n",
        "pax_id,ace_awarded\nann,True,more\n",
    ):
        write(tmp_path / "awarded_table.csv", invalid_csv)
        with pytest.raises(Exception, match="pax_id|awarded_table"):
            land_hand_kept_lists(spark, str(tmp_path), out)
    leaders_df = tables.SITE_LEADERS.read(spark, out)
    assert to_sorted_tuples(leaders_df) == [
        ("ao-hill", "club_a", 'Lee, "the" Q', "lee")
    ]
    assert to_sorted_tuples(tables.CATALOGUE.read(spark, out)) == [
        (1, "zeal", "Zeal", "trying"),
        (2, "ace", "Ace", None),
    ]
    corrections_df = tables.CORRECTIONS.read(spark, out)
    assert [row[2] for row in to_sorted_tuples(corrections_df)] == [
        day("2022-01-05"),
        None,
    ]
    awarded_df = unpivot_ledger(tables.read_wide_ledger(spark, out))
    assert to_sorted_tuples(awarded_df) == [("ann", "6_pack"), ("bob", "ace")]


def test_single_file_can_contain_pages_from_multiple_regions(spark, tmp_path, out):
    pages = [
        {"region": region, "members": [{"id": region}]}
        for region in ("007", "club_a", "007")
    ]
    write(tmp_path / "members/all.json", "\n".join(map(json.dumps, pages)))
    write(tmp_path / "channels/all.json", '{"region": "007", "channels": []}')
    land_chat_export(spark, str(tmp_path), out)
    # Synthetic invalid pages: truncated JSON, an error response and a blank file.
    for invalid_page in ('{"channels": [{"id": "C2"}], "reg', '{"ok": false}', "\n"):
        write(tmp_path / "channels/more.json", invalid_page)
        with pytest.raises(ValueError, match="1 of the pages"):
            land_chat_export(spark, str(tmp_path), out)
    members_df = tables.MEMBERS.read(spark, out).select("member_id", "region")
    assert to_sorted_tuples(members_df) == [("007", "007"), ("club_a", "club_a")]
