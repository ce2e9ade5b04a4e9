"""Test access audits, role mining and folder reports with synthetic users."""

import random
from datetime import date
from unittest.mock import patch

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clerkwork.operators import joins
from clerkwork.plans.audit import access, folders, gaps, roles, sheets
from clerkwork.sources.workspace import stage
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    assert_rows,
    entry,
    evaluate_expression,
    session_settings,
    read_csv_output,
)


def to_tsv(pdf: pd.DataFrame) -> str:
    return pdf.to_csv(sep="\t", index=False, lineterminator="\r\n")


def test_merge_matches_pandas_with_null_and_duplicate_keys(
    spark, tables, out, as_if_large
):
    rng = random.Random(5)

    def make_random_sheet(num_rows: int, **choices) -> pd.DataFrame:
        return pd.DataFrame(
            {
                name.replace("_", " "): rng.choices(values, k=num_rows)
                for name, values in choices.items()
            }
        )

    report = make_random_sheet(
        60,
        Report_Title="rst",
        Note="n",
        User_ID=[None, None, "a", "A", "b", "stranger"],
        User_Name="uvw",
    )
    users = make_random_sheet(
        12, User_ID=[None, "a", "b"], Title="xyz", Position_Number=[None, "1", "2", "9"]
    )
    estimated = make_random_sheet(
        9, Position_Number=[None, "1", "2"], Permission_Name="pqr"
    )
    sheets_by_name = {
        "1.report": report[:25],
        "2.report": report[25:],
        "1.users": users,
        "1.estimated": estimated,
    }
    tables.add_files(
        {
            f"/audit/{name}.tsv": "\n" + to_tsv(pdf)
            for name, pdf in sheets_by_name.items()
        }
    )

    merged = report.merge(users, on="User ID", how="left").merge(
        estimated, on="Position Number", how="left"
    )
    merged = merged[
        [
            "User ID",
            "User Name",
            "Report Title",
            "Title",
            "Position Number",
            "Permission Name",
        ]
    ]
    expected = [
        ("/audit", *row)
        for row in merged.astype(object).where(merged.notna(), None).itertuples()
    ]
    assert_rows(access.access_audit_merge(spark, tables.path, out), expected)
    assert [next(iter(row.items())) for row in read_csv_output(f"{out}/audit_csv")] == [
        ("row_index", str(n)) for n in merged.index
    ]


def test_handles_sheets_with_missing_header_or_key(spark, tables):
    tables.add_files(
        {
            "/a/x.users.tsv": None,
            "/a/y.report.tsv": "User Name\nAnn\n\t",
            "/a/z.report.tsv": "User ID\tUser ID\na\tb\na\nA\n\tb",
        }
    )
    expected = [
        ("User ID,Title,Position Number", 0, 0, 0),
        ("User ID,Report Title", 2, 2, 0),
        ("User Name,Report Title", 4, 1, 1),
    ]
    assert_rows(
        sheets.audit_sheet_check(spark, tables.path).drop(
            "full_path", "audit", "sheet"
        ),
        expected,
    )
    assert_matches_sql(
        access.access_audit_merge(spark, tables.path), "access_audit_merge", tables.path
    )


@pytest.mark.parametrize("share_with_extras", [0.2, 1])
def test_role_mining_recovers_ground_truth_from_noisy_data(
    spark, tables, out, share_with_extras
):
    rng = random.Random(2)
    true_roles = {
        f"P{role}": {"login", *[f"perm {role}.{n}" for n in range(7)]}
        for role in range(4)
    }
    report = ["User ID\tReport Title", "\torphan", "silent\t"]
    users = ["User ID\tPosition Number"]
    positions = {}
    for user_index in range(240):
        position = positions[f"u{user_index}"] = rng.choice(list(true_roles))
        permissions = {
            name for name in sorted(true_roles[position]) if rng.random() > 0.04
        }
        permissions |= (
            {f"extra {user_index}"} if rng.random() < share_with_extras else set()
        )
        report += [f"u{user_index}\t{name}" for name in permissions] * 2
        users.append(f"u{user_index}\t{position}")
    tables.add_files(
        {
            "/a/1.report.tsv": "\n".join([*report, "loner\tunique"]),
            "/a/1.users.tsv": "\n".join(users),
        }
    )

    proposals = roles.access_role_mining(spark, tables.path, out).collect()
    assert_rows(
        [(row.position_number, row.permission) for row in proposals],
        [(p, name) for p in true_roles for name in true_roles[p]],
    )
    assert min(row.users_in_role / row.position_users for row in proposals) > 0.9
    assert 0.85 < min(row.support for row in proposals) < 1
    members = {
        row.user_id: row for row in spark.read.parquet(f"{out}/role_members").collect()
    }
    assert members.pop("loner").role == "loner" and set(members) == set(positions)
    assert all(
        positions[row.role] == positions[user] and row.similarity >= 0.5
        for user, row in members.items()
    )


def stage_grants(spark, audits: dict[int, dict[int, set]]):
    rows = [
        (audit, user, str(name))
        for audit, grants in audits.items()
        for user in grants
        for name in grants[user]
    ]
    return stage(
        spark.createDataFrame(rows, "audit long, user_id long, permission string")
    )


def reference_roles(
    spark, grants: dict[int, set], min_similarity: float
) -> list[tuple]:
    """Return each user's role and Jaccard similarity, using sequential brute-force leader clustering."""

    def jaccard(user_a: int, user_b: int) -> float:
        return len(grants[user_a] & grants[user_b]) / len(
            grants[user_a] | grants[user_b]
        )

    same_profile_users = {
        user: [other for other in grants if grants[other] == grants[user]]
        for user in grants
    }
    hashes = dict(
        zip(
            grants,
            evaluate_expression(spark, F.xxhash64("value"), list(grants), "value long"),
        )
    )
    representatives = {min(users) for users in same_profile_users.values()}
    leaders = []
    for candidate in sorted(
        representatives,
        key=lambda user: (
            len(same_profile_users[user]),
            len(grants[user]),
            hashes[user],
        ),
        reverse=True,
    ):
        if all(jaccard(candidate, leader) < min_similarity for leader in leaders):
            leaders.append(candidate)
    nearest = {
        user: max((jaccard(user, leader), leader) for leader in leaders)
        for user in grants
    }
    return [(user, role, score) for user, (score, role) in nearest.items()]


@pytest.mark.parametrize(
    "min_similarity, settings", [(0.5, {}), (0.7, LARGE_DATA_SETTINGS)]
)
def test_roles_match_brute_force_for_overlapping_bundles(
    spark, min_similarity, settings
):
    rng = random.Random(3)
    bundles = [[0, 1, *rng.sample(range(2, 20), 6)] for _ in range(8)]

    def sample_permissions() -> set:
        base_permissions = {name for name in rng.choice(bundles) if rng.random() > 0.08}
        return base_permissions | set(rng.sample(range(30), rng.randrange(3)))

    audits = {
        audit: {user: sample_permissions() for user in range(num_users)}
        for audit, num_users in ((1, 120), (2, 30))
    }
    expected = [
        (audit, *row)
        for audit, grants in audits.items()
        for row in reference_roles(spark, grants, min_similarity)
    ]
    with session_settings(spark, settings):
        assert_rows(
            roles.assign_roles(stage_grants(spark, audits), min_similarity), expected
        )


def test_role_mining_does_not_materialize_profile_pairs(spark, as_if_large):
    rng = random.Random(4)
    grants = {user: set(rng.sample(range(40), 8)) for user in range(150)}
    staged_row_counts = []

    def stage_and_count(df):
        staged_df = stage(df)
        staged_row_counts.append(staged_df.count())
        return staged_df

    with patch.object(roles, "stage", stage_and_count), patch.object(
        joins, "stage", stage_and_count
    ):
        members_df = roles.assign_roles(stage_grants(spark, {1: grants})).drop("audit")
    assert max(staged_row_counts) <= sum(map(len, grants.values()))
    assert_rows(members_df, reference_roles(spark, grants, 0.5))


def test_roles_match_brute_force_for_large_permission_sets(spark):
    large_leader_spans = [
        *[(0, 300)] * 2,
        (0, 600),
        (100, 400),
        (0, 257),
        (0, 256),
        (150, 300),
        (151, 300),
    ]
    small_leader_spans = [*[(1000, 1200)] * 2, (1000, 1400), (999, 1400), (1000, 1100)]
    grants = {
        user: set(range(*span))
        for user, span in enumerate(
            [*large_leader_spans, *small_leader_spans, (0, 5000)]
        )
    }
    assert_rows(
        roles.assign_roles(stage_grants(spark, {1: grants})).drop("audit"),
        reference_roles(spark, grants, 0.5),
    )


def test_users_with_disjoint_permissions_get_separate_roles_at_zero_threshold(spark):
    grants = {1: set(range(300)), 2: set(range(300, 600)), 3: {600}, 4: {0}}
    members_df = roles.assign_roles(
        stage_grants(spark, {1: grants}), min_similarity=0
    ).drop("audit")
    assert_rows(members_df, [(1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 1, 1 / 300)])


def test_users_similar_to_a_non_leader_and_each_other_share_a_role(spark):
    grants = dict(
        enumerate(map(set, [*["abcdef"] * 3, *["cdefgh"] * 2, "defghij", "efghij"]))
    )
    members_df = roles.assign_roles(stage_grants(spark, {1: grants})).drop("audit")
    assert_rows(
        members_df,
        [
            (0, 0, 1),
            (1, 0, 1),
            (2, 0, 1),
            (3, 5, 5 / 8),
            (4, 5, 5 / 8),
            (5, 5, 1),
            (6, 5, 6 / 7),
        ],
    )


@pytest.mark.parametrize("held", [{}, {1: {"a"}, 2: {"a", "b"}}])
def test_role_mining_terminates_when_no_match_is_possible(spark, held):
    members_df = roles.assign_roles(stage_grants(spark, {1: held}), min_similarity=1.5)
    assert_rows(members_df, [(1, user, user, 1) for user in held])


def test_acl_report_filters_by_root_and_quotes_csv_fields(spark, tables, out):
    grant = {
        "identity_ref": 'CORP\\"é"',
        "access_type": "Deny",
        "is_inherited": True,
        "inheritance_flags": "A, B",
    }
    tables.add(
        "share_entries",
        *[
            entry(path, is_folder=True, acl=[None, grant])
            for path in ("/r", "/r/a, b", "/rest")
        ],
    )
    tables.add("share_entries", entry("/r/file", acl=[grant]))
    folders.folder_acl_report(spark, tables.path, out)
    report_df = folders.folder_acl_report(spark, tables.path, out, root="/r/")
    assert_rows(
        report_df.select("folder_path", "entry_no"), [("/r", 2), ("/r/a, b", 2)]
    )
    csv_rows = read_csv_output(f"{out}/folder_acl_csv")
    assert list(csv_rows[0]) == list(folders.COLUMN_HEADERS.values())
    assert_rows(
        [row.values() for row in csv_rows],
        [(path, 'CORP\\"é"', "Deny", "true", "A, B", "") for path in ("/r", "/r/a, b")],
    )


def sheet(*lines: str) -> str:
    return "\n".join(lines).replace(",", "\t")


AUDIT_FILES = {
    "/a/1.report.tsv": sheet(
        "User ID,Report Title",
        *["ann,Pay"] * 2,
        "ann,Hire",
        "Ann,pay",
        "bo,",
        "cy,Void",
        ",Pay",
    ),
    "/a/1.users.tsv": sheet(
        "User ID,Position Number",
        "ann,",
        "ann,1",
        "ann,2",
        "bo,",
        "cy,3",
        "idle,1",
        ",1",
    ),
    "/a/1.estimated.tsv": sheet(
        "Position Number,Permission Name", "1,pay", "2,pay", "2,sign", "3,", ",all"
    ),
    "/b/1.report.tsv": sheet("Report Title,User ID", "Pay,ann"),
    "/b/1.users.tsv": None,
}
TITLE_PERMISSIONS = [
    ("Pay", "pay"),
    ("Pay", "pay"),
    ("Hire", "hire"),
    ("Hire", "view"),
    ("Void", None),
]


def test_assigns_each_user_verdict(spark, tables):
    audit_a_verdicts = [
        ("ann", 3, "authorized"),
        ("Ann", 1, "unknown_user"),
        ("bo", 1, "no_position"),
        ("cy", 1, "not_expected"),
    ]
    expected = [
        *[("/a", *row) for row in audit_a_verdicts],
        ("/b", "ann", 1, "unknown_user"),
    ]
    assert_rows(
        access.audit_user_verdicts(spark, tables.add_files(AUDIT_FILES)), expected
    )


def test_permission_gaps_writes_review_csv_and_quarantines_unmapped_rows(
    spark, tables, out
):
    titles_df = spark.createDataFrame(
        TITLE_PERMISSIONS, "report_title string, permission_name string"
    )
    tables.add_files(AUDIT_FILES)
    audit_a_gaps = [
        ("/a", "ann", *gap)
        for gap in (("hire", "excess"), ("sign", "missing"), ("view", "excess"))
    ]
    expected_review_rows = [*audit_a_gaps, ("/b", "ann", "pay", "excess")]
    for _ in range(2):
        gaps_df = gaps.audit_permission_gaps(spark, tables.path, out, titles=titles_df)
    assert_rows(gaps_df, [*expected_review_rows, ("/a", "ann", "pay", "authorized")])
    assert [
        tuple(row.values()) for row in read_csv_output(f"{out}/review_csv")
    ] == expected_review_rows
    unmapped_df = spark.read.parquet(f"{out}/quarantine").select(
        "user_id", "report_title"
    )
    assert_rows(unmapped_df, [("Ann", "pay"), ("bo", None), ("cy", "Void")])


def test_bundles_contain_permissions_shared_by_most_role_members(spark, tables):
    tables.add(
        "audit_titles",
        *[
            {"report_title": t, "permission_name": name}
            for t, name in [*TITLE_PERMISSIONS, ("Own", "own")]
        ],
    )
    titles_by_user = {
        1: "Pay Hire Own",
        2: "Pay Hire Hire",
        3: "Hire Void unknown",
        None: "Own",
    }
    access_rows = [
        (user, title)
        for user, titles in titles_by_user.items()
        for title in titles.split()
    ]
    position = {"audit_id": 1, "position_number": "P"}
    tables.add(
        "audit_access",
        *[
            {**position, "user_id": user, "report_title": title}
            for user, title in access_rows
        ],
    )
    bundles_df = roles.position_permission_bundles(spark, tables.path).select(
        "permission", "support", "users_in_role"
    )
    assert_rows(bundles_df, [("hire", 1, 3), ("view", 1, 3), ("pay", 2 / 3, 3)])


def test_leavers_must_be_terminated_in_every_record(spark, tables):
    early, late = date(2020, 1, 1), date(2020, 6, 1)
    records = [
        (" Ann@x.example ", 5, early),
        ("ann@x.example", 6, late),
        ("bo@x.example", 5, None),
        ("ann", 5, late),
    ]
    records += [("cy@x.example", 5, late), ("cy@x.example", None, None)]
    records += [("di@x.example", 0, late), ("ed@x.example", 5, late)]
    tables.add(
        "hr_employees",
        *[
            {"preml1": email, "prtedh": day, "prtede": termination_date}
            for email, day, termination_date in records
        ],
    )
    names = [(1, "ANN"), (1, "ann"), (2, "ann"), (1, "di"), (1, " bo")]
    logins = [(site, f"{name}@x.example") for site, name in names]
    tables.add(
        "site_users", *[{"site_id": site, "login_name": name} for site, name in logins]
    )
    expected = [("ann@x.example", late, 2, 2), ("bo@x.example", None, 0, 1)]
    assert_rows(
        access.leavers_with_access(spark, tables.add_files(AUDIT_FILES)), expected
    )


def test_acl_drift_is_checked_only_when_parent_and_child_have_acls(spark, tables):
    def make_acl_entry(
        identity: str | None,
        access_type: str = "Allow",
        inherited: bool | None = True,
        flags: str | None = None,
    ) -> dict:
        return {
            "identity_ref": identity,
            "access_type": access_type,
            "is_inherited": inherited,
            "inheritance_flags": flags,
        }

    inheritable_entries = [
        make_acl_entry(identity, flags="ContainerInherit, ObjectInherit")
        for identity in ("Same", "Cut", "cut", "Flip", None)
    ]
    acls = {
        "/p": [
            *inheritable_entries,
            make_acl_entry("files", flags="ObjectInherit"),
            None,
        ],
        "/p/child": [
            make_acl_entry("SAME"),
            make_acl_entry("cut", inherited=None),
            make_acl_entry("flip", "Deny"),
            make_acl_entry("files"),
            make_acl_entry(None),
        ],
        "/p/unknown": None,
        "/p/unknown/below": [make_acl_entry("x")],
        "/P/orphan": [make_acl_entry("x")],
    }
    tables.add(
        "share_entries",
        *[entry(path, is_folder=True, acl=acl) for path, acl in acls.items()],
    )
    tables.add("share_entries", entry("/p/file", acl=[]))
    findings = [("cut", "Allow", "missing"), ("flip", "Allow", "missing")]
    findings += [("flip", "Deny", "stale"), ("files", "Allow", "stale")]
    assert_rows(
        folders.folder_acl_drift(spark, tables.path),
        [("/p/child", *finding) for finding in findings],
    )
