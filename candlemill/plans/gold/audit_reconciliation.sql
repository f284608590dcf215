WITH bars AS (FROM audit_bars), trades AS (FROM audit_trades)
FROM {{reconciliation}}
