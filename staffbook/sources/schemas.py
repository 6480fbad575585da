"""Declared schemas of the HR and payroll tables.

Every table is read under its schema; nothing is inferred. Keys are 64-bit,
money is ``decimal(18,2)``, business dates are ``date`` and audit times are
``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PERCENT_HISTORY = T.DecimalType(5, 2)
RATIO = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "departments": _struct(("id", T.LongType()), ("name", T.StringType())),
    "positions": _struct(
        ("id", T.LongType()), ("name", T.StringType()), ("department_id", T.LongType())
    ),
    "employees": _struct(
        ("id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("middle_name", T.StringType()),
        ("birthday", T.DateType()),
        ("email", T.StringType()),
        ("position_id", T.LongType()),
        ("manager_id", T.LongType()),
        ("hire_date", T.DateType()),
        ("salary", MONEY),
        ("bonus_percent", MONEY),
        ("dismiss_date", T.DateType()),
    ),
    "bonus_types": _struct(("id", T.LongType()), ("name", T.StringType())),
    "payroll": _struct(
        ("id", T.LongType()),
        ("employee_id", T.LongType()),
        ("type", T.StringType()),
        ("amount", MONEY),
        ("payment_date", T.DateType()),
        ("bonus_type_id", T.LongType()),
    ),
    "salary_history": _struct(
        ("id", T.LongType()),
        ("employee_id", T.LongType()),
        ("salary", MONEY),
        ("bonus_percent", PERCENT_HISTORY),
        ("date_from", T.DateType()),
        ("date_to", T.DateType()),
        ("position_id", T.LongType()),
        ("seq", T.LongType()),
    ),
    "salary_changes": _struct(
        ("seq", T.LongType()),
        ("employee_id", T.LongType()),
        ("effective_date", T.DateType()),
        ("salary", MONEY),
        ("bonus_percent", MONEY),
        ("position_id", T.LongType()),
        ("recorded_at", T.TimestampNTZType()),
    ),
    "dismissal_reasons": _struct(("id", T.LongType()), ("name", T.StringType())),
    "dismissals": _struct(
        ("id", T.LongType()),
        ("employee_id", T.LongType()),
        ("dismiss_date", T.DateType()),
        ("recorded_at", T.TimestampNTZType()),
        ("reason_id", T.LongType()),
    ),
    "pay_calendar": _struct(("pay_date", T.DateType()), ("period_end", T.DateType())),
    "hiring_plan": _struct(
        ("plan_id", T.LongType()),
        ("position_id", T.LongType()),
        ("qty", T.IntegerType()),
        ("salary", MONEY),
        ("start_date", T.DateType()),
    ),
    "payroll_runs": _struct(
        ("run_id", T.LongType()),
        ("payment_date", T.StringType()),
        ("type", T.StringType()),
        ("payments", T.LongType()),
        ("total", MONEY),
    ),
    "change_approvals": _struct(
        ("seq", T.LongType()), ("approver_id", T.LongType()), ("reason", T.StringType())
    ),
}

# Columns the source declares mandatory (NOT NULL), per table.
REQUIRED: dict[str, list[str]] = {
    "departments": ["name"],
    "positions": ["name", "department_id"],
    "employees": ["first_name", "last_name", "hire_date"],
    "payroll": ["employee_id", "type", "amount", "payment_date"],
    "salary_history": ["employee_id", "salary", "date_from"],
    "dismissals": ["employee_id", "dismiss_date", "recorded_at", "reason_id"],
}

# Declared maximum text lengths, in Unicode code points: (table, column, limit).
TEXT_LIMITS: list[tuple[str, str, int]] = [
    ("employees", "first_name", 50),
    ("employees", "last_name", 50),
    ("employees", "middle_name", 50),
    ("employees", "email", 100),
    ("departments", "name", 100),
    ("positions", "name", 100),
    ("dismissal_reasons", "name", 100),
    ("bonus_types", "name", 50),
    ("payroll", "type", 20),
]

# Foreign keys: (rule name, child table, child column, parent table).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("positions.department_id", "positions", "department_id", "departments"),
    ("employees.position_id", "employees", "position_id", "positions"),
    ("employees.manager_id", "employees", "manager_id", "employees"),
    ("payroll.employee_id", "payroll", "employee_id", "employees"),
    ("payroll.bonus_type_id", "payroll", "bonus_type_id", "bonus_types"),
    ("salary_history.employee_id", "salary_history", "employee_id", "employees"),
    ("dismissals.employee_id", "dismissals", "employee_id", "employees"),
    ("dismissals.reason_id", "dismissals", "reason_id", "dismissal_reasons"),
]

# Tables whose ``id`` column is the primary key.
KEYED_TABLES: list[str] = [
    "departments",
    "positions",
    "employees",
    "bonus_types",
    "payroll",
    "salary_history",
    "dismissal_reasons",
    "dismissals",
]

HISTORY_COLUMNS = [f.name for f in SCHEMAS["salary_history"].fields]
EMPLOYEE_COLUMNS = [f.name for f in SCHEMAS["employees"].fields]
PAYROLL_COLUMNS = [f.name for f in SCHEMAS["payroll"].fields]
DISMISSAL_COLUMNS = [f.name for f in SCHEMAS["dismissals"].fields]
CHANGE_COLUMNS = [f.name for f in SCHEMAS["salary_changes"].fields]
