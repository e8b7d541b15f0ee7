"""Table definitions and integrity rules, declared once as data.

Every warehouse table is described by its Spark schema and its rules:
primary key (the first column), required columns, allowed values, maximum
text lengths, non-negative amounts and references to parent tables. The
integrity operators, the loaders and the landing jobs all read these
declarations, so a rule is stated in exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
RATE = T.DecimalType(7, 4)
SCORE = T.DecimalType(8, 2)
UTILISATION = T.DecimalType(6, 4)
PROBABILITY = T.DecimalType(6, 4)

# Allowed values of the two enumerated columns.
LOAN_STATUS_VALUES = ("active", "closed", "defaulted", "charged_off", "past_due")
GENDER_VALUES = ("male", "female", "other")


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _struct(
    ("customer_id", T.LongType()), ("external_customer_id", T.StringType()),
    ("first_name", T.StringType()), ("last_name", T.StringType()),
    ("birth_date", T.DateType()), ("gender", T.StringType()), ("job", T.StringType()),
    ("zip_code", T.StringType()), ("region", T.StringType()),
    ("created_at", T.TimestampType()), ("updated_at", T.TimestampType()))

ACCOUNTS = _struct(
    ("account_id", T.LongType()), ("customer_id", T.LongType()),
    ("account_type", T.StringType()), ("account_open_date", T.DateType()),
    ("account_status", T.StringType()),
    ("created_at", T.TimestampType()), ("updated_at", T.TimestampType()))

LOANS = _struct(
    ("loan_id", T.LongType()), ("account_id", T.LongType()), ("product_type", T.StringType()),
    ("origination_date", T.DateType()), ("principal_amount", MONEY),
    ("outstanding_balance", MONEY), ("term_months", T.IntegerType()),
    ("interest_rate", RATE), ("loan_status", T.StringType()),
    ("next_payment_due_date", T.DateType()), ("last_payment_date", T.DateType()),
    ("created_at", T.TimestampType()), ("updated_at", T.TimestampType()))

PAYMENTS = _struct(
    ("payment_id", T.LongType()), ("loan_id", T.LongType()), ("payment_date", T.DateType()),
    ("payment_amount", MONEY), ("payment_method", T.StringType()),
    ("balance_after", MONEY), ("created_at", T.TimestampType()))

CREDIT_HISTORY = _struct(
    ("credit_history_id", T.LongType()), ("customer_id", T.LongType()),
    ("report_date", T.DateType()), ("score_source", T.StringType()),
    ("score_value", SCORE), ("total_accounts", T.IntegerType()),
    ("delinquent_accounts", T.IntegerType()), ("revolving_utilization", UTILISATION),
    ("created_at", T.TimestampType()))

DELINQUENCIES = _struct(
    ("delinquency_id", T.LongType()), ("loan_id", T.LongType()), ("as_of_date", T.DateType()),
    ("days_past_due", T.IntegerType()), ("default_flag", T.BooleanType()),
    ("created_at", T.TimestampType()))

LOAN_APPLICATIONS = _struct(
    ("application_id", T.LongType()), ("Age", T.StringType()), ("Sex", T.StringType()),
    ("Job", T.StringType()), ("LoanAmount", T.StringType()), ("LoanDuration", T.StringType()),
    ("LoanPurpose", T.StringType()), ("Risk", T.StringType()),
    ("source_file", T.StringType()), ("received_at", T.TimestampType()))

SCORE_REQUESTS = _struct(
    ("request_id", T.LongType()), ("received_at", T.TimestampType()),
    ("channel", T.StringType()), ("body", T.StringType()))

LOAN_CHANGES = _struct(
    ("change_id", T.LongType()), ("loan_id", T.LongType()), ("changed_at", T.TimestampType()),
    ("op", T.StringType()), ("loan_status", T.StringType()), ("outstanding_balance", MONEY),
    ("interest_rate", RATE), ("last_payment_date", T.DateType()),
    ("next_payment_due_date", T.DateType()))

CUSTOMER_CHANGES = _struct(
    ("change_id", T.LongType()), ("customer_id", T.LongType()), ("changed_at", T.TimestampType()),
    ("op", T.StringType()), ("last_name", T.StringType()), ("job", T.StringType()),
    ("zip_code", T.StringType()), ("region", T.StringType()))

PAYMENT_SCHEDULE = _struct(
    ("instalment_id", T.LongType()), ("loan_id", T.LongType()), ("due_date", T.DateType()),
    ("amount_due", MONEY), ("created_at", T.TimestampType()))

PREDICTIONS = _struct(
    ("prediction_id", T.StringType()), ("run_id", T.StringType()), ("loan_id", T.LongType()),
    ("snapshot_date", T.DateType()), ("probability", PROBABILITY), ("threshold", PROBABILITY),
    ("predicted_label", T.BooleanType()), ("explain_json", T.StringType()),
    ("created_at", T.TimestampType()))

FEATURE_STORE = _struct(
    ("feature_id", T.StringType()), ("loan_id", T.LongType()), ("snapshot_date", T.DateType()),
    ("feature_json", T.StringType()), ("created_at", T.TimestampType()))

MODEL_RUNS = _struct(
    ("run_id", T.StringType()), ("model_name", T.StringType()), ("model_version", T.StringType()),
    ("run_date", T.TimestampType()), ("metrics", T.StringType()), ("artifact_path", T.StringType()))


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` must match ``parent.parent_column`` unless NULL."""
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableRules:
    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    max_lengths: dict[str, int] = field(default_factory=dict)
    non_negative: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    # Text columns that hold a JSON document.
    documents: tuple[str, ...] = ()
    # Rows repeating the key are re-sent copies (payments, delinquencies,
    # applications) rather than conflicting records.
    copies_share_key: bool = False

    @property
    def key(self) -> str:
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


TABLES: dict[str, TableRules] = {
    "customers": TableRules(
        "customers", CUSTOMERS,
        required=("customer_id", "created_at", "updated_at"),
        enums={"gender": GENDER_VALUES},
        max_lengths={"external_customer_id": 100, "first_name": 150, "last_name": 150,
                     "job": 100, "zip_code": 20, "region": 100}),
    "accounts": TableRules(
        "accounts", ACCOUNTS,
        required=("account_id", "customer_id", "created_at", "updated_at"),
        max_lengths={"account_type": 50, "account_status": 50},
        references=(Reference("customer_id", "customers", "customer_id"),)),
    "loans": TableRules(
        "loans", LOANS,
        required=("loan_id", "account_id", "principal_amount", "created_at", "updated_at"),
        enums={"loan_status": LOAN_STATUS_VALUES},
        max_lengths={"product_type": 100},
        non_negative=("principal_amount",),
        references=(Reference("account_id", "accounts", "account_id"),)),
    "payments": TableRules(
        "payments", PAYMENTS,
        required=("payment_id", "loan_id", "payment_date", "payment_amount", "created_at"),
        max_lengths={"payment_method": 50},
        non_negative=("payment_amount",),
        references=(Reference("loan_id", "loans", "loan_id"),),
        copies_share_key=True),
    "credit_history": TableRules(
        "credit_history", CREDIT_HISTORY,
        required=("credit_history_id", "customer_id", "report_date", "created_at"),
        max_lengths={"score_source": 100},
        references=(Reference("customer_id", "customers", "customer_id"),)),
    "delinquencies": TableRules(
        "delinquencies", DELINQUENCIES,
        required=("delinquency_id", "loan_id", "as_of_date", "created_at"),
        references=(Reference("loan_id", "loans", "loan_id"),),
        copies_share_key=True),
    "predictions": TableRules(
        "predictions", PREDICTIONS,
        required=("prediction_id", "snapshot_date", "probability", "created_at"),
        documents=("explain_json",),
        references=(Reference("run_id", "model_runs", "run_id"), Reference("loan_id", "loans", "loan_id"))),
    "feature_store": TableRules(
        "feature_store", FEATURE_STORE,
        required=("feature_id", "loan_id", "snapshot_date", "created_at"),
        references=(Reference("loan_id", "loans", "loan_id"),)),
    "model_runs": TableRules(
        "model_runs", MODEL_RUNS,
        required=("run_id", "model_name", "run_date"),
        documents=("metrics",),
        max_lengths={"model_name": 200, "model_version": 50, "artifact_path": 500}),
}

# The six tables the integrity checks cover, parents first.
WAREHOUSE = ("customers", "accounts", "loans", "payments", "credit_history", "delinquencies")

# Raw feeds, read as delivered.
RAW = {
    "loan_applications": LOAN_APPLICATIONS,
    "score_requests": SCORE_REQUESTS,
    "loan_changes": LOAN_CHANGES,
    "customer_changes": CUSTOMER_CHANGES,
    "payment_schedule": PAYMENT_SCHEDULE,
}


def schema_of(name: str) -> T.StructType:
    if name in TABLES:
        return TABLES[name].schema
    return RAW[name]
