"""Tests for HR business rules and outputs. All employee data is synthetic."""

from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pytest

from clerkwork.plans.hr import (
    hierarchy,
    locations,
    payroll,
    quality,
    report_run,
    roster,
    staff,
)
from clerkwork.plans.hr.warehouse import StaffFilter
from clerkwork.sources.tables import SchemaMismatchError, read_table
from tests.support import assert_matches_sql, assert_rows, read_csv_output


def employee(number: str, **columns) -> dict:
    return {
        "pren": number,
        "prer": "001",
        "prtedh": 0,
        "prcknm": f"Person {number}",
        **columns,
    }


def link(number: str, supervisor: str | None) -> dict:
    return {"sper": "001", "spen": number, "spsper": "001 ", "spspen": supervisor}


def make_pay_employee(number: int, **columns) -> dict:
    group = {"pccgp": "185p ", "pcdiv": "DA", "pcexpd": "99999999 "}
    eligible = {
        "emjbcd": "drv ",
        "emjbds": "DTR",
        "emdcg": "dx",
        "emests": "AC",
        "emdept": "OPS",
        "empco": "P1",
    }
    return {
        "emes": number,
        "emcm": "01",
        "empid": f"  {number}",
        "control_groups": [group],
        **eligible,
        **columns,
    }


def test_roster_eligibility_rules_and_export(spark, tables, out):
    logins = [
        {"attr": "azureemail ", "txt": "b@x.example"},
        {"attr": "AZUREEMAIL", "txt": "a@x.example"},
    ]
    tables.add(
        "pay_employees",
        make_pay_employee(1, attrs=logins, emdhir=20200229, embday=19900230),
        make_pay_employee(2, emests=None),
        make_pay_employee(3, emests="zz", emjbcd="EXE"),
        make_pay_employee(4, emjbcd="OFF", control_groups=None, emspes=1),
        *[make_pay_employee(5, emjbcd="OFF", attrs=logins[:1])] * 2,
        *[make_pay_employee(7, emests="ZZ", attrs=[login]) for login in logins],
        make_pay_employee(
            6, control_groups=[{"pccgp": "185", "pcexpd": "20181231"}, None]
        ),
    )
    tables.add(
        "hr_employees",
        employee("  4", prl02="ded", prl04="WGV ", prpos="o1"),
        employee("  5", prl02="DED", prl04="WGV"),
    )
    tables.add(
        "hr_codes",
        {"cdtype": "pos", "cder": "001", "cdfive": "O1", "cddesc": "35 "},
        {"cdtype": "ALLOW", "cdfive": "3"},
    )
    assert_rows(
        roster.roster_eligibility(spark, tables.path),
        [("01", 1, "driver"), ("01", 3, "listed"), ("01", 4, "office")],
    )
    assert_matches_sql(
        roster.roster_export(spark, tables.path, out), "roster_export", tables.path
    )

    override_df = spark.createDataFrame([("2",)], "number string")
    roster.roster_export(
        spark, tables.path, out, allowed=override_df, admins=override_df
    )
    exported_rows = [
        (row["Employee Id"], row["Role"], row["Hire Date"], row["Username"])
        for row in read_csv_output(f"{out}/roster_csv")
    ]
    assert_rows(
        exported_rows,
        [
            ("  1", "Employee", "02/29/2020", "a@x.example"),
            ("  2", "Admin", "", ""),
            ("  4", "Group Manager", "", ""),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{out}/several_logins"),
        [("01", n, 2, "a@x.example", "b@x.example") for n in (1, 7)],
    )


def test_report_outputs_are_sorted(spark, sample_data, out):
    data_dir = str(sample_data / "sf0.01")
    staff.department_directories(spark, data_dir, out)
    staff.org_charts(spark, data_dir, out)
    staff.staff_supervisor_report(spark, data_dir, out)
    locations.open_locations_report(spark, data_dir, out)
    sort_columns = {
        "directories_csv/report=risk": "name",
        "charts_csv/chart=ops": "name",
        "staff_csv": "supervisor_id",
        "locations_csv": "location_code",
    }
    for folder, column in sort_columns.items():
        values = [row[column].upper() for row in read_csv_output(f"{out}/{folder}")]
        assert len(values) > 20 and values == sorted(values)
    assert {
        row.descriptions > 1
        for row in spark.read.parquet(f"{out}/ambiguous_codes").collect()
    } == {True}


def test_filters_and_name_lists_are_configurable(spark, tables):
    tables.add(
        "hr_employees",
        employee("1", prl03="fin ", prfnm="ann "),
        employee("2", prl03="FIN", prtedh=5),
        employee("3"),
    )
    tables.add("hr_supervisors", link("1", "2"), link("1", "2"), link("1", "nobody"))
    tables.add("hr_codes")
    directory_df = staff.department_directories(
        spark, tables.path, filters={"finance": StaffFilter({"prl03": ["Fin"]})}
    )
    assert_rows(
        directory_df,
        [
            ("finance", "1", "Person 1", None, "Person 2"),
            ("finance", "1", "Person 1", None, None),
        ],
    )
    matched_df = staff.employee_access_lookup(
        spark, tables.path, spark.createDataFrame([("ANN",), ("Ann",)], "name string")
    )
    assert_rows(matched_df.select("employee_id", "org_code"), [("1", "--fin-")] * 3)


def test_staging_quarantines_invalid_dates_and_is_idempotent(spark, tables, out):
    tables.add(
        "pay_employees",
        make_pay_employee(1, emdhir=0),
        make_pay_employee(1),
        make_pay_employee(2, embday=20201340),
        make_pay_employee(2, embday=7),
        make_pay_employee(3, emdhir=-1, embday=7),
    )
    payroll.payroll_staging_load(spark, tables.path, out)
    result_df = payroll.payroll_staging_load(spark, tables.path, out)
    assert_rows(
        result_df.select("emes", "verdict"),
        [(1, "ok"), (2, "bad_birth_date"), (3, "bad_hire_date")],
    )
    assert_rows(
        spark.read.parquet(f"{out}/staged").select("employee_id", "job_code"),
        [("1", "DRV")],
    )
    assert_rows(
        spark.read.parquet(f"{out}/quarantine").select("emdhir", "embday"),
        [(None, 20201340), (None, 7), (-1, 7)],
    )


def test_hierarchy_handles_diamonds_cycles_and_unknown_employees(spark, tables):
    diamond = ["ba", "ca", "db", "dc", "ed", "fb", "fc", "bz"]
    closed_cycle = ["pq", "qr", "rp", "sp"]
    cycle_with_exit = ["uv", "vu", "va", "wu"]
    invalid_links = ["aa", "a?", "?a"]
    tables.add("hr_employees", *map(employee, "abcdefpqrsuvwzz"))
    tables.add(
        "hr_supervisors",
        link("a", None),
        *[
            link(*pair)
            for pair in diamond * 2 + closed_cycle + cycle_with_exit + invalid_links
        ],
    )
    chains_df = hierarchy.org_chain_of_command(spark, tables.path)
    spans_df = hierarchy.org_span_of_control(spark, tables.path)
    assert_matches_sql(chains_df, "org_chain_of_command", tables.path)
    assert_matches_sql(spans_df, "org_span_of_control", tables.path)
    assert_rows(
        chains_df.filter("employee_no in ('E', 'S')"),
        [("001", "E", 3, "001", "A"), ("001", "S", None, None, None)],
    )
    assert_rows(
        spans_df.filter("employee_no in ('A', 'P')"),
        [("001", "A", 3, 8), ("001", "P", 2, 3)],
    )


def test_security_class_model_meets_title_baseline_on_recent_hires(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    records = quality.build_classification_records(
        read_table(spark, data_dir, "hr_employees")
    ).collect()
    training_rows = [
        row
        for row in records
        if row.known_class and row.hired and row.hired < date(2018, 1, 1)
    ]
    class_counts = defaultdict(
        Counter, {None: Counter(row.known_class for row in training_rows)}
    )
    for row in training_rows:
        class_counts[row.title][row.known_class] += row.title is not None
    majority_class = {
        title: min(counts, key=lambda label: (-counts[label], label))
        for title, counts in class_counts.items()
    }

    predictions = quality.security_class_model(spark, data_dir).collect()
    assert_rows([row[:-1] for row in predictions], set(records) - set(training_rows))
    assert len({(row.title, row.suggested_class) for row in predictions}) == len(
        {row.title for row in predictions}
    )
    assert {row.suggested_class for row in predictions} <= set(class_counts[None])
    num_correct = sum(row.known_class == row.suggested_class for row in predictions)
    assert num_correct >= sum(
        row.known_class == majority_class.get(row.title, majority_class[None])
        for row in predictions
    )


def test_security_class_model_handles_edge_cases(spark, tables):
    training_date = date(2010, 1, 1)
    holdout_date = date(2018, 1, 1)
    tables.add(
        "hr_employees",
        *[employee("1", prtitl="senior clerk ", prdohe=holdout_date)] * 2,
        employee("2", prtitl="  ", prsec=" ", prdohe=training_date),
        employee("3", prtitl="Pilot", prsec="exe"),
    )
    assert_rows(
        quality.security_class_model(spark, tables.path).select("suggested_class"),
        [(None,)] * 3,
    )

    examples = [("Hauler", "DRV")] * 3 + [("Junior Clerk", "off ")] * 2
    tables.add(
        "hr_employees",
        *[
            employee(f"t{n}", prtitl=t, prsec=c, prdohe=training_date)
            for n, (t, c) in enumerate(examples)
        ],
    )
    predictions_df = quality.security_class_model(spark, tables.path).select(
        "title", "known_class", "suggested_class"
    )
    assert_rows(
        predictions_df,
        [("SENIOR CLERK", None, "OFF"), (None, None, "DRV"), ("PILOT", "EXE", "DRV")],
    )


def code(
    code_type: str,
    company: str | None,
    key: str,
    value: str | None,
    expiry: str = "99999999",
) -> dict:
    return {
        "cdtype": code_type,
        "cder": company,
        "cdfive": key,
        "cddesc": value,
        "cdexpd": expiry,
    }


def test_headcount_by_current_payroll_group(spark, tables):
    second_group = {"pccgp": "7", "pcdiv": "db", "pcexpd": "99999999"}
    excluded_groups = [
        {**second_group, "pcexpd": "20190101"},
        {**second_group, "pcdiv": None},
        None,
    ]
    employees = [
        make_pay_employee(1),
        make_pay_employee(1),
        make_pay_employee(1, control_groups=[second_group]),
        make_pay_employee(1, emcm="02"),
    ]
    tables.add(
        "pay_employees",
        *employees,
        make_pay_employee(2, control_groups=excluded_groups),
        make_pay_employee(3, control_groups=None),
    )
    group_codes = [code("pr ", "da", "185P", name) for name in ("west ", "east", None)]
    tables.add(
        "hr_codes",
        *group_codes,
        code("PR", "DB", "7", "old", "20190101"),
        code("POS", "DB", "7", "other list"),
    )
    expected = [
        ("DA", "185P", "EAST", 2, 1),
        ("DB", "7", None, 1, 1),
        ("", "", None, 2, 0),
    ]
    assert_rows(payroll.payroll_group_headcount(spark, tables.path), expected)


def test_key_check_reports_duplicates_and_conflicts(spark, tables):
    tables.add(
        "hr_employees",
        employee("a", prpos="p "),
        employee("A ", prpos="P"),
        employee("a"),
        employee(" a"),
    )
    tables.add("hr_supervisors", link("a", "x"), link("a", "y"), link("b", "x"))
    ignored_codes = [code("LOC", None, "n", "v"), code("PR", "1", "n", "v")]
    tables.add(
        "hr_codes",
        *[code("loc", "1", "n", None), *ignored_codes] * 2,
        code("POS", "1", "n", "v"),
    )
    expected = [
        ("employee", "001", "A", 3, 1),
        ("supervisor", "001", "A", 2, 2),
        ("location", "1", "N", 2, 0),
    ]
    assert_rows(quality.hr_key_check(spark, tables.path), expected)


def test_reconciliation_reports_unmatched_employees_and_status_mismatches(
    spark, tables
):
    termination_dates = [
        ("  1 ", 0),
        ("  1", 9),
        ("  2", None),
        ("  3", 0),
        ("4", 0),
        ("  5", 9),
    ]
    tables.add(
        "hr_employees",
        *[employee(number, prtedh=day) for number, day in termination_dates],
    )
    statuses = [(1, "AC"), (1, "ZZ"), (2, "AC"), (3, None), (4, "zz "), (5, "zz ")]
    tables.add(
        "pay_employees",
        *[make_pay_employee(number, emests=status) for number, status in statuses],
    )
    expected = [
        ("  2", "status_differs", False, True),
        ("  3", "status_differs", True, False),
        ("4", "hr_only", True, None),
        ("  4", "payroll_only", None, False),
    ]
    assert_rows(
        quality.hr_payroll_reconciliation(spark, tables.path),
        [("001", *row) for row in expected],
    )


def test_supervisor_link_check_reports_each_error_type(spark, tables):
    tables.add(
        "hr_employees", employee("a"), employee("b"), employee("b", prcknm="Renamed")
    )
    raw_links = [
        ("a", "B ", "person b "),
        ("a", "b", "renamed"),
        ("a", "b", "Old"),
        ("a", "b", "old "),
        ("b", "a", None),
    ]
    raw_links += [("a", "a", "Other"), ("a", None, None), ("z", "z", None)]
    tables.add(
        "hr_supervisors",
        *[
            {**link(number, supervisor), "spspnm": name}
            for number, supervisor, name in raw_links
        ],
    )
    expected = [
        ("A", "B", "OLD", "stale_name"),
        ("B", "A", None, "stale_name"),
        ("A", "A", "OTHER", "self_link"),
        ("A", None, None, "unknown_supervisor"),
        ("Z", "Z", None, "unknown_employee"),
    ]
    assert_rows(
        quality.supervisor_link_check(spark, tables.path).drop(
            "company", "supervisor_company"
        ),
        expected,
    )


@pytest.fixture
def warehouse(spark, tables):
    """Return a session with each warehouse table registered as a temp view and a qualified global temp view."""
    legal_columns = {"prl01": "001", "prl02": "ADM", "prl03": "LEG", "prsec": "OFF"}
    tables.add(
        "hr_employees",
        employee("1", **legal_columns),
        employee("2", **legal_columns),
        employee("3"),
    )
    tables.add("hr_supervisors", link("1", "2"), link("1", "3"))
    tables.add("pay_employees", make_pay_employee(1))
    open_location = {"eler": "001", "ellocation": "x", "elfut3": ""}
    tables.add(
        "hr_locations",
        *[{**open_location, "elunt": unit} for unit in (None, None, "u")],
    )
    tables.add("hr_codes")
    session = spark.newSession()
    for name in report_run.WAREHOUSE_TABLES:
        read_table(session, tables.path, name).createTempView(name)
        session.table(name).createOrReplaceGlobalTempView(f"old_{name}")
    return session


def test_publishes_all_reports_from_catalog_tables(warehouse, out):
    nonempty_reports = {
        "roster": (1, 1, 0),
        "open_locations": (3, 1, 0),
        "staff": (3, 2, 1),
        "legal": (3, 2, 1),
    }
    empty_reports = dict.fromkeys(
        ["access_lookup", "risk", "safety", "ops", "tech"], (0, 0, 0)
    )
    expected = [
        (report, *counts)
        for report, counts in (nonempty_reports | empty_reports).items()
    ]
    qualified_names = {
        name: f"global_temp.old_{name}" for name in report_run.WAREHOUSE_TABLES
    }
    assert_rows(report_run.publish_reports(warehouse, qualified_names, out), expected)
    assert_rows(report_run.hr_report_run(warehouse, "catalog:", out), expected)
    assert len(read_csv_output(f"{out}/directories_csv/report=legal")) == 3


def test_publishes_nothing_when_schema_validation_fails(warehouse, out):
    warehouse.table("hr_codes").drop("cddesc").createTempView("cut_codes")
    with pytest.raises(
        SchemaMismatchError,
        match="hr_locations: .* nowhere.places\nhr_codes: cddesc .* missing",
    ):
        report_run.publish_reports(
            warehouse, {"hr_locations": "nowhere.places", "hr_codes": "cut_codes"}, out
        )
    assert not Path(out).exists()
