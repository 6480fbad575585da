"""The jobs: employee mart, reports, payroll runs, HR changes, salary history,
ingestion and audits. Each module holds pure ``DataFrame`` functions; the
``jobs`` module binds them to a data-set folder and writes their tables."""
