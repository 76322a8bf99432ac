"""Contact list validation, suppression and deduplication. This module does not send messages."""

from pyspark.sql import DataFrame

from venuedex.city import City
from venuedex.functions import phones, text, urls
from venuedex.functions.sql import literal
from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.joins import with_group_aggregates

NAME_PLACEHOLDER = "{{restaurant}}"
WAS_SENT = "outcome <=> 'sent'"


def parse_sent_log(sent_log: DataFrame) -> DataFrame:
    """Return the trimmed, non-blank log lines as ``phone``, keeping duplicates."""
    return sent_log.selectExpr(f"{text.trim('line')} AS phone").filter("phone != ''")


def distinct_logged_phones(sent_log: DataFrame) -> DataFrame:
    """Return the distinct logged phone numbers, with an ``in_log`` flag for use after an outer join."""
    return assign(parse_sent_log(sent_log).distinct(), in_log="true")


def normalize_attempts(attempts: DataFrame) -> DataFrame:
    """Trim ``phone`` to match the sent log and drop attempts without a phone number."""
    return assign(attempts, phone=text.trim("phone")).filter("phone != ''")


def successful_attempts(attempts: DataFrame) -> DataFrame:
    """Return the distinct attempts that were sent successfully."""
    return (
        normalize_attempts(attempts.filter(WAS_SENT))
        .selectExpr("attempt_id", "phone", "attempted_at")
        .distinct()
    )


def normalize_contacts(contacts: DataFrame, city: City) -> DataFrame:
    """Normalize ``phone`` to international format, or null if invalid, and add ``business_name``."""
    return assign(
        contacts,
        phone=phones.to_international("phone", city),
        business_name=text.business_name("name"),
    )


def screen_contacts(contacts: DataFrame, sent_log: DataFrame, city: City) -> DataFrame:
    """Add each contact's ``status`` within its dataset: 'invalid', 'suppressed', 'repeat' or 'due'."""
    screened = with_group_aggregates(
        normalize_contacts(contacts, city),
        ["phone", "dataset"],
        spread_by="row_id",
        extend=lambda phone_groups: phone_groups.join(
            distinct_logged_phones(sent_log), "phone", "left"
        ),
        first_row_id="min(row_id)",
    )
    return screened.selectExpr(
        "* EXCEPT (first_row_id, in_log)",
        """CASE
            WHEN phone IS NULL THEN 'invalid'
            WHEN in_log THEN 'suppressed'
            WHEN row_id > first_row_id THEN 'repeat'
            ELSE 'due'
        END AS status""",
    )


def screen_numbers(contacts: DataFrame, sent_log: DataFrame, city: City) -> DataFrame:
    """Return the first contact per dataset and phone number, with its ``status`` and the number of ``contacts``."""
    phone_groups = aggregate_by(
        normalize_contacts(contacts, city),
        ["phone", "dataset"],
        earliest="min(struct(row_id IS NULL AS is_unnumbered, row_id, business_name))",
        contacts="count(*)",
    )
    return phone_groups.join(
        distinct_logged_phones(sent_log), "phone", "left"
    ).selectExpr(
        "dataset",
        "phone",
        "earliest.row_id",
        "earliest.business_name",
        "contacts",
        "CASE WHEN phone IS NULL THEN 'invalid' WHEN in_log THEN 'suppressed' ELSE 'due' END AS status",
    )


def count_outcomes(screened_numbers: DataFrame, due_result: str = "'due'") -> DataFrame:
    """Count screened contacts per dataset and ``result``. Duplicate contacts for a due number count as 'repeat'."""
    outcomes = screened_numbers.selectExpr(
        "dataset",
        f"""stack(2,
            IF(status = 'due', {due_result}, status), 1L,
            IF(status = 'due', 'repeat', status), contacts - 1) AS (result, contacts)""",
    )
    return aggregate_by(
        outcomes.filter("contacts > 0"), ["dataset", "result"], contacts="sum(contacts)"
    )


def with_message(outbox: DataFrame, template: str) -> DataFrame:
    """Render the template with each ``business_name``, adding the message as plain and percent-encoded text."""
    rendered = assign(
        outbox,
        message=f"replace({literal(template)}, {literal(NAME_PLACEHOLDER)}, business_name)",
    )
    return assign(rendered, encoded_message=urls.percent_encode("message"))
