"""staffbook: workforce and payroll analytics as Spark DataFrame jobs.

The library builds an employee mart, reports quarterly payroll on a cash and an
accrual basis, department churn and employee pay quartiles, generates salary and
bonus runs, applies hires, promotions, raises and dismissals, maintains salary
history in batch or as a stream, and checks data integrity.

Layout:

* ``staffbook.sources``   -- declared schemas, table loaders, snapshot sinks
* ``staffbook.functions`` -- column expressions (exact money ratios, dates, names)
* ``staffbook.operators`` -- reusable DataFrame operators (dedupe, lookups,
  global ranking, point-in-time lookups, quality checks)
* ``staffbook.plans``     -- the jobs: mart, reports, payroll, HR changes,
  history, ingestion and audits
* ``staffbook.streaming`` -- Structured Streaming forms of the maintenance jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
