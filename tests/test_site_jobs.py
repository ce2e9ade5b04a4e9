"""Tests for the team-site permission jobs, using synthetic sites."""

import random

import pytest

from clerkwork.plans.sites import grants, lists, objects, reach, report
from clerkwork.plans.sites.grants import SITE_GROUP, USER
from clerkwork.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows, read_csv_output


def make_site_object(
    object_id: int,
    kind: str,
    parent_id: int | None,
    has_unique: bool | None,
    **overrides,
) -> dict:
    unique_assignments = [
        {
            "principal_type": USER,
            "login_name": "u",
            "title": f"owner of {object_id}",
            "levels": ["Read"],
        }
    ]
    location = {
        "site_id": 1,
        "web_url": "https://t.example/s",
        "web_path": "/s",
        "parent_id": parent_id,
    }
    identity = {"object_id": object_id, "kind": kind, "title": str(object_id)}
    return {
        **identity,
        **location,
        "has_unique": has_unique,
        "is_hidden": False,
        "assignments": unique_assignments if has_unique else None,
        **overrides,
    }


@pytest.mark.parametrize(
    "switches, shown",
    [
        ({}, {1: 1, 2: 2}),
        ({"item_level": True}, {1: 1, 2: 2, 4: 4}),
        ({"recursive": True}, {1: 1, 2: 2, 8: 8}),
        ({"include_inherited": True}, {1: 1, 2: 2, 3: 1}),
        (
            {"recursive": True, "item_level": True, "include_inherited": True},
            {1: 1, 2: 2, 3: 1, 4: 4, 5: 4, 6: 1, 7: 7, 8: 8},
        ),
    ],
)
def test_report_options_control_included_objects(spark, tables, out, switches, shown):
    tables.add(
        "site_objects",
        make_site_object(8, "Web", 1, True),
        make_site_object(1, "Web", None, True),
        make_site_object(2, "List", 1, True),
        make_site_object(3, "List", 1, None),
        make_site_object(4, "ListItem", 3, True, list_id=3),
        make_site_object(5, "ListItem", 4, False, list_id=3),
        make_site_object(6, "Web", 1, False),
        make_site_object(7, "Web", 6, True),
        make_site_object(9, "List", 1, True, title="style library"),
        make_site_object(10, "List", 1, True, is_hidden=None),
    )
    admins = [
        {"site_id": 1, "login_name": str(n), "title": title, "is_site_admin": True}
        for n, title in enumerate(["b", None, "A", "b"])
    ]
    tables.add("site_users", *admins)
    tables.add("hr_codes", {"cdtype": "xlist ", "cdfive": "Style Library  "})

    report.site_permission_report(spark, tables.path, out, **switches)
    admin_row, *object_rows = read_csv_output(f"{out}/permissions_csv")
    assert list(admin_row) == list(report.HEADINGS.values())
    assert (admin_row["Object"], admin_row["Users"]) == ("Site Collection", "A,b,b")
    assert [(row["Title"], row["Users"]) for row in object_rows] == [
        (str(object_id), f"owner of {source_id}")
        for object_id, source_id in shown.items()
    ]


@pytest.mark.parametrize(
    "job",
    [
        report.site_permission_report,
        report.site_permission_report_recursive,
        report.site_permission_report_inherited,
    ],
)
def test_members_can_be_written_to_separate_tables(spark, tables, out, job):
    assignments = [
        {"principal_type": SITE_GROUP, "login_name": name, "levels": ["Read"]}
        for name in ("All", "Nobody")
    ]
    tables.add(
        "site_objects", make_site_object(1, "Web", None, True, assignments=assignments)
    )
    tables.add(
        "site_users",
        *[
            {"site_id": 1, "login_name": name, "group_names": ["all", "ALL"]}
            for name in "abc"
        ],
    )
    tables.add(
        "site_users",
        {"site_id": 1, "login_name": "d", "title": "Dee", "is_site_admin": True},
    )
    tables.add("hr_codes")
    report_df = job(spark, tables.path, out, members_apart=True)
    assert_rows(
        report_df.select("object_type", "users"),
        [("Site Collection", "1 user(s)"), ("Site", "3 user(s)")],
    )
    assert_rows(
        spark.read.parquet(f"{out}/group_members"),
        [(1, "all", name, None) for name in "abc"],
    )
    assert_rows(spark.read.parquet(f"{out}/administrators"), [(1, "d", "Dee")])


def test_user_reach_counts_distinct_objects_across_overlapping_groups(spark, tables):
    rng = random.Random(4)
    groups = ["Members", "members", "Owners", "A", "B", "C", None]

    def make_random_assignment() -> dict:
        principal_type = rng.choice([SITE_GROUP, SITE_GROUP, USER, "SecurityGroup"])
        name = f"U{rng.randrange(20)}" if principal_type == USER else rng.choice(groups)
        return {
            "principal_type": principal_type,
            "login_name": name,
            "levels": rng.choices(
                ["Read", "FULL control", "limited access", None], k=2
            ),
        }

    root_objects = [
        make_site_object(
            n,
            "List",
            None,
            True,
            assignments=[make_random_assignment() for _ in range(n % 5)],
        )
        for n in range(80)
    ]
    tables.add(
        "site_objects",
        *root_objects,
        *[
            make_site_object(n, "ListItem", rng.randrange(n), False)
            for n in range(80, 300)
        ],
    )
    logins = [f"{letter}{n}" for n in range(30) for letter in "uU"]
    tables.add(
        "site_users",
        *[
            {
                "site_id": 1,
                "login_name": name,
                "group_names": rng.choices(groups, k=n % 5),
            }
            for n, name in enumerate(logins)
        ],
    )
    assert_matches_sql(
        reach.site_user_reach(spark, tables.path), "site_user_reach", tables.path
    )


def test_keyset_pagination_matches_planned_pages(spark, tables):
    tables.add(
        "site_objects",
        *[
            make_site_object(
                100 - n, "ListItem", 1, n % 2 == 0, list_id=1, item_no=n // 3
            )
            for n in range(12)
        ],
    )
    planned_pages = (
        lists.list_item_pages(spark, tables.path, page_size=4)
        .orderBy("page_no")
        .collect()
    )
    assert [page.has_more for page in planned_pages] == [True, True, False]
    objects_df = read_table(spark, tables.path, "site_objects")
    cursor = None
    for page in planned_pages:
        items = lists.get_page_after(objects_df, 1, cursor, page_size=4).collect()
        assert page[2:6] == (
            items[0].item_no,
            items[-1].item_no,
            len(items),
            sum(item.has_unique for item in items),
        )
        cursor = (items[-1].item_no, items[-1].object_id)
    assert lists.get_page_after(objects_df, 1, cursor).isEmpty()


@pytest.fixture
def granted(tables) -> str:
    assignment_values = [
        (SITE_GROUP, "OWNERS", "ignored", ["Edit", None, "limited ACCESS", "Edit"]),
        (USER, "u", "Una", ["Limited Access"]),
        (SITE_GROUP, "Empty", None, ["Read"]),
        (None, "x", None, ["Read"]),
        (SITE_GROUP, "Nameless", None, ["Read"]),
        (SITE_GROUP, "empty", None, ["Edit"]),
        (SITE_GROUP, "Idle", None, None),
    ]
    assignments = [
        dict(zip(["principal_type", "login_name", "title", "levels"], values))
        for values in assignment_values
    ]
    root = make_site_object(1, "Web", None, True, assignments=[*assignments, None])
    tables.add("site_objects", root, make_site_object(2, "List", 1, False))
    users = [(1, "b", ["owners", "Owners"]), (1, "b", ["owners"]), (1, "Z", ["owners"])]
    users += [(1, None, ["nameless"]), (2, "x", ["empty"])]
    user_rows = [
        {
            "site_id": site_id,
            "login_name": str(n),
            "title": title,
            "group_names": groups,
        }
        for n, (site_id, title, groups) in enumerate(users)
    ]
    return tables.add("site_users", *user_rows)


def test_grant_rows_match_expected_values(spark, granted):
    expected = [
        (1, 1, "Z,b,b", SITE_GROUP, "Edit,Edit", "SharePoint Group: OWNERS"),
        (1, 4, None, None, "Read", "Direct Permissions"),
        (1, 5, "", SITE_GROUP, "Read", "SharePoint Group: Nameless"),
    ]
    assert_rows(grants.site_grant_rows(spark, granted), expected)


def test_empty_group_grants_include_only_effective_grants(spark, granted):
    assert_rows(grants.site_empty_group_grants(spark, granted), [(1, "empty", 1)])


def test_object_catalog_resolves_type_and_url_for_each_kind(spark, tables):
    tables.add(
        "site_objects",
        make_site_object(1, "Web", None, True, title=None),
        make_site_object(
            2, "List", 1, False, object_path="/s/docs", form_path="/s/form"
        ),
        make_site_object(
            3, "ListItem", 2, False, fs_type="Folder", object_path="/s/docs/f"
        ),
        make_site_object(4, "ListItem", 3, False, fs_type="folder", file_name="a.txt"),
        make_site_object(5, "ListItem", 2, False, list_id=2, item_no=7),
        make_site_object(6, "ListItem", 2, False, list_id=99),
        make_site_object(7, "web", 1, False, web_url="https://s.example/s"),
    )
    expected = [
        (1, "Site", None, "https://t.example/s"),
        (2, "List or Library", "2", "https://t.example/s/docs"),
        (3, "Folder", None, "https://t.example/s/docs/f"),
        (4, "File", "a.txt", "https://t.example"),
        (5, "List Item", "5", "https://t.example/s/form?ID=7"),
        (6, "List Item", "6", "https://t.example?ID="),
        (7, "List or Library", "7", "https:/.example"),
    ]
    assert_rows(objects.site_object_catalog(spark, tables.path), expected)


@pytest.fixture
def site_tree(tables) -> str:
    tables.add("hr_codes", {"cdtype": "XLIST", "cdfive": "style library "})
    return tables.add(
        "site_objects",
        make_site_object(1, "Web", None, False),
        make_site_object(2, "List", 1, True, title=None, assignments=None),
        make_site_object(3, "ListItem", 2, None, list_id=2),
        make_site_object(4, "ListItem", 3, False, list_id=2),
        make_site_object(5, "Web", 1, None),
        make_site_object(6, "List", 5, True),
        make_site_object(7, "Web", 1, True),
        make_site_object(8, "List", 7, False),
        make_site_object(9, "ListItem", 99, True, list_id=8),
        make_site_object(10, "List", 1, True, title="Style Library"),
        make_site_object(11, "List", 7, False, is_hidden=None),
        make_site_object(12, "Web", 13, False),
        make_site_object(13, "Web", 12, False),
        make_site_object(14, "List", 99, False),
    )


def test_permission_source_is_nearest_object_with_unique_permissions_or_null(
    spark, site_tree
):
    self_sources = {n: (n, 0) for n in (2, 6, 7, 9, 10)}
    sources = (
        self_sources
        | {3: (2, 1), 4: (2, 2), 8: (7, 1), 11: (7, 1)}
        | dict.fromkeys([1, 5, 12, 13, 14], (None, None))
    )
    assert_rows(
        objects.site_permission_source(spark, site_tree),
        [(n, *source) for n, source in sources.items()],
    )


def test_scan_scope_matches_expected_values(spark, site_tree):
    depths = {1: 0, 2: 0, 3: 0, 4: 0, 5: 1, 6: 1, 7: 1, 8: 1, 9: 1}
    expected = [
        (n, 1, depth, n in (1, 2), n in (1, 2, 7, 9)) for n, depth in depths.items()
    ]
    assert_rows(objects.site_scan_scope(spark, site_tree), expected)
