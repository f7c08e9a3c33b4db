"""Names of the stored model tables."""

DIM_DATE = "dim_date"
DIM_ACCOUNT = "dim_account"
DIM_MERCHANT = "dim_merchant"
FACT = "fact_transaction"
STAGING = "stg_transactions"
KEYED_DIMENSIONS = (DIM_ACCOUNT, DIM_MERCHANT)
DIMENSION_TABLES = (DIM_DATE, *KEYED_DIMENSIONS)
MODEL_TABLES = (*DIMENSION_TABLES, FACT, STAGING)

# These tables are specific to one build of the model and are invalidated by a rebuild.
EXCEPTIONS = "dq_exceptions"
EXCEPTION_FACTS = "dq_exception_facts"
LOADED_RUNS = "loaded_runs"
MERGED_CORRECTIONS = "merged_corrections"
APPLIED_ACCOUNT_UPDATES = "applied_account_updates"
FACT_RECORDS = (
    EXCEPTIONS,
    EXCEPTION_FACTS,
    LOADED_RUNS,
    MERGED_CORRECTIONS,
    APPLIED_ACCOUNT_UPDATES,
)
