"""The wallet's source tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstuse.sources.files import stored_bytes

BROADCAST_FILE_BYTES = 4 * 1024 * 1024

SCHEMAS = {
    "dim_user": """
        user_identifier string, created_account_date timestamp_ltz, user_type_identifier bigint,
        channel_user_identifier bigint, gender_identifier bigint, account_level int,
        state_name string, birth_state string, birth_date timestamp_ltz, card_linked_date date,
        is_active boolean, phone_confirmation_date timestamp_ntz,
        email_confirmation_date timestamp_ntz""",
    "fact_transaction": """
        transaction_identifier bigint, user_identifier string, transaction_date timestamp_ltz,
        transaction_type_identifier bigint, transaction_amount bigint, is_reversed_flag boolean,
        loaded_at timestamp_ltz""",
    "loyalty_users": "user_id string, account_id bigint",
    "labelled_signups": """
        user_id string, signup_date date, signup_ts timestamp_ltz, user_type_identifier bigint,
        account_level int, state_name string, gender string, user_type string,
        channel_detail string, birth_date date, birth_state string, card_linked_date date,
        is_active boolean, phone_conf_ts timestamp_ltz, email_conf_ts timestamp_ltz,
        loyalty_account_id bigint, has_loyalty int, referral_code string,
        activation_date_ever date, latest_tx_date date, first_tx_type string,
        label_activated_30d int""",
    "scoring_batch": """
        line_id bigint, user_id string, signup_ts string, signup_date string, gender string,
        user_type string, channel_detail string, birth_state string, birth_date string,
        state_name string, card_linked_date string, phone_conf_ts string, email_conf_ts string,
        has_loyalty string, agent_note string""",
    "score_log": """
        score_id bigint, run_id string, artifact_version string, scored_at_utc timestamp_ltz,
        user_id string, signup_date date, gender string, channel_detail string, state_abbr string,
        score_w30 double, score_cash_in double, score_spei double, score_p2p double,
        p_w0 double, p_w1 double, p_w7 double, p_w30 double, activation_date_ever date,
        first_tx_type string, label_activated_30d int""",
    "dim_gender": "gender_identifier bigint, gender_type string",
    "dim_user_channel": "channel_user_identifier bigint, channel_detail string",
    "dim_user_type": "user_type_identifier bigint, user_type_detail string",
    "dim_transaction_type": "transaction_type_identifier bigint, transaction_type string",
    "tx_type_rules": "rule_id bigint, rule_set string, transaction_type string, tx_class int",
    "state_spellings": "spelling string, kind string, state_code string, region_bucket int",
}


@dataclass(frozen=True)
class Tables:
    """Reader for source tables, each stored under ``folder`` as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table with its declared schema; no file is opened until an action runs."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def catalogue(self, name: str) -> DataFrame:
        """Read a low-cardinality lookup table, with a broadcast hint if it is small on disk."""
        should_broadcast = (
            stored_bytes(self.spark, self.path(name)) <= BROADCAST_FILE_BYTES
        )
        return F.broadcast(self[name]) if should_broadcast else self[name]

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with the schema inferred from its files, for jobs that validate columns."""
        return self.spark.read.parquet(self.path(name))
