"""Finance reports and data-quality audits, as functions from DataFrames to DataFrames.

* ``calendar``  -- month to fiscal quarter; the months, quarters and versions on offer
* ``variance``  -- actuals against budget per department and account
* ``burn``      -- operating expense per business function
* ``cash``      -- as-of date, daily cash, accounts that stopped reporting
* ``runway``    -- trailing burn, CapEx plan and the cash projection
* ``spend``     -- cloud and marketing breakdown for a month
* ``kpi``       -- KPI scorecard, headline metrics and narrative
* ``costs``     -- shared costs, project costs, campaign spend that is in the ledger too
* ``statement`` -- monthly income statement
* ``outlook``   -- rolling forecast, estimate of late costs
* ``currency``  -- exchange-rate effect
* ``conformed`` -- repaired ledger
* ``profiling`` -- table and column profiles, declared key checks, previews
* ``audits``    -- repeated rows, grain collisions, month labels, late postings
"""
