"""Fuzz the sample tables with edge cases while respecting their constraints.

Injects nulls at every nesting level, duplicate rows, hot keys covering a third of a table, and
cyclic or dangling parent references. All anomalies are synthetic and exist only for testing.
"""

import random
from pathlib import Path

from tests.support import TableBuilder, read_stored_rows

NON_NULL_COLUMNS = {
    "hr_employees": {"pren", "prer"},
    "hr_supervisors": {"spen", "sper"},
    "pay_employees": {"emcm", "emes", "empid"},
    "hr_locations": {"eler", "ellocation"},
    "hr_codes": {"cdfive", "cdtype"},
    "site_objects": {"kind", "object_id", "site_id", "web_path", "web_url"},
    "site_users": {"login_name", "site_id"},
    "crawl_pages": {"fetch_id", "fetched_at", "host", "is_start", "spider", "url"},
    "share_entries": {"full_path", "is_folder", "modified_at"},
    "ledger_events": {"event_id", "event_kind", "event_time", "ledger_id", "txn_id"},
    "patch_updates": {"local_update_id"},
    "host_services": {"machinename", "polled_at", "service_name"},
    "audit_access": {"audit_id"},
    "audit_titles": {"report_title"},
    "documents": {"doc_id"},
}
# Rows that share these key columns must be exact duplicates.
KEY_COLUMNS = {
    "ledger_events": ("event_id",),
    "host_services": ("machinename", "polled_at", "service_name"),
}
TABLES_ALLOWING_DUPLICATES = {
    "hr_employees",
    "hr_supervisors",
    "pay_employees",
    "hr_locations",
    "hr_codes",
    "audit_titles",
    *KEY_COLUMNS,
}
HOT_KEYS = {
    "hr_employees": [("prer", "prpos"), ("preml1",)],
    "hr_supervisors": [("spsper", "spspen")],
    "pay_employees": [("emcm", "emspes")],
    "hr_locations": [("eler", "ellocation")],
    "site_objects": [("list_id", "parent_id"), ("item_no",)],
    "ledger_events": [("ledger_id", "txn_id"), ("event_time",)],
    "patch_updates": [("superseded_by",), ("content_files",)],
    "host_services": [("machinename", "polled_at")],
}
SELF_REFERENCE_COLUMNS = {
    "site_objects": ("parent_id", "object_id"),
    "patch_updates": ("superseded_by", "local_update_id"),
}


def write_fuzzed_tables(source_dir: Path, target_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = TableBuilder(target_dir)
    for table_name, non_null_columns in NON_NULL_COLUMNS.items():
        rows = read_stored_rows(source_dir, table_name)
        for key_columns in HOT_KEYS.get(table_name, []):
            hot_key_row = rng.choice(
                [row for row in rows if all(row[column] for column in key_columns)]
            )
            for row in rng.sample(rows, len(rows) // 3):
                row.update({column: hot_key_row[column] for column in key_columns})
        if table_name in SELF_REFERENCE_COLUMNS:
            reference_column, id_column = SELF_REFERENCE_COLUMNS[table_name]
            cycle_rows = rng.sample(rows, 4)
            for row, successor in zip(
                cycle_rows, [cycle_rows[1], cycle_rows[2], cycle_rows[0], cycle_rows[0]]
            ):
                row[reference_column] = successor[id_column]
            rng.choice(rows)[reference_column] = -1
        rows = [
            {
                c: v if c in non_null_columns else _inject_nulls(v, rng)
                for c, v in row.items()
            }
            for row in rows
        ]
        if table_name in KEY_COLUMNS:
            rows = list(
                {
                    tuple(row[column] for column in KEY_COLUMNS[table_name]): row
                    for row in rows
                }.values()
            )
        if table_name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        tables.add(table_name, *rows[::2])
        tables.add(table_name, *rows[1::2])
    return tables.path


def _inject_nulls(value, rng: random.Random):
    if rng.random() < 0.04:
        return None
    if isinstance(value, list):
        return [
            _inject_nulls(element, rng)
            for element in value + value[: rng.random() < 0.1]
        ]
    if isinstance(value, dict):
        return {
            name: _inject_nulls(field_value, rng) for name, field_value in value.items()
        }
    return value
