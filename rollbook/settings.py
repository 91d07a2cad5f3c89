"""Job configuration: letter fields, program names and run options."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from rollbook.errors import RollbookError
from rollbook.functions.formats import (
    as_text,
    constant_formatter,
    format_date,
    format_decimal,
    format_integer,
    format_percent,
)
from rollbook.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_integer,
    parse_percent,
)
from rollbook.functions.text import EXACT
from rollbook.operators.attributes import Field

# Trial runs use a fixed timestamp so that their results are comparable.
TRIAL_RUN_TIME = datetime(2024, 10, 31, 10, 15, 45)

# Attribute IDs of the letter fields in the student information system.
SUMMARY_FIELDS = (
    Field(4134, "p_school"),
    Field(4130, "p_school_id", format_integer, parse_integer),
    Field(4125, "p_nine_date", format_date, parse_date),
    Field(4122, "p_pct", format_percent, parse_percent),
    Field(4123, "p_absent_days", format_decimal, parse_decimal),
    Field(4124, "p_sched_days", format_integer, parse_integer),
    Field(4539, "s_school"),
    Field(4131, "s_school_id", format_integer, parse_integer),
    Field(4126, "s_nine_date", format_date, parse_date),
    Field(4127, "s_pct", format_percent, parse_percent),
    Field(4128, "s_absent_days", format_decimal, parse_decimal),
    Field(4129, "s_sched_days", as_text, parse_integer),
)
FIRST_TERM = "1"
CURRENT_TERM = Field(
    4132, "current_term", constant_formatter(FIRST_TERM), insert_only=True
)

# Attribute IDs of the registration fields derived from a person's enrollments.
ENROLLMENT_FIELDS = (Field(5001, "calendar_id"), Field(5002, "start_date", format_date))


@dataclass(frozen=True)
class Fallback:
    """Configuration for populating a letter slot from daily facts when the summary lacks it.

    Applies to students with a reconciled row whose ``gap_column`` is null, and aggregates the facts
    for their current enrollments of ``service_type``. If ``shows_absent_share`` is set, the metrics
    include the absence rate alongside the values of ``fields``.
    """

    name: str
    service_type: str
    gap_column: str
    fields: tuple[Field, ...]
    shows_absent_share: bool = False


PRIMARY_FALLBACK = Fallback(
    name="primary",
    service_type="P",
    gap_column="p_school",
    fields=(
        Field(4134, "school"),
        Field(4122, "attended_share", format_percent),
        Field(4123, "counted_days", format_decimal),
        Field(4124, "last_day_no", format_integer),
    ),
)
SECONDARY_FALLBACK = Fallback(
    name="secondary",
    service_type="S",
    gap_column="s_school_id",
    fields=(
        Field(4539, "school"),
        Field(4127, "attended_share", format_percent),
        Field(4128, "counted_days", format_decimal),
        Field(4129, "last_day_no", format_integer),
    ),
    shows_absent_share=True,
)


@dataclass(frozen=True)
class Programs:
    """Secondary programs merged under one name in letters when a student attends several."""

    names: tuple[str, ...] = ("Academy", "Campus")
    merged_name: str = "Central"


@dataclass(frozen=True)
class Settings:
    """Options for a job run.

    Attributes:
        run_time: Timestamp applied to written rows. It also identifies the run, so pass the same
            value to rerun or resume. Defaults to the current time for a run with a target, and
            to ``TRIAL_RUN_TIME`` for a trial run without one.
        strict: Fail on a value that cannot be written, instead of reporting it and continuing.
        collation: Collation for string comparisons; see ``rollbook.functions.text``.
        attribute_group: The attribute dictionary group that maintenance operates on.
        files_per_batch: Maximum number of input files per micro-batch.
        trigger_interval: Keep a stream running and poll for files at this interval, for example
            ``"5 minutes"``. If unset, the stream stops after processing the available files.
    """

    run_time: datetime | None = None
    strict: bool = False
    collation: str = EXACT
    attribute_group: str = "attendance"
    programs: Programs = Programs()
    summary_fields: tuple[Field, ...] = SUMMARY_FIELDS
    term_field: Field = CURRENT_TERM
    primary: Fallback = PRIMARY_FALLBACK
    secondary: Fallback = SECONDARY_FALLBACK
    files_per_batch: int = 10_000
    trigger_interval: str | None = None

    @property
    def fallbacks(self) -> tuple[Fallback, Fallback]:
        return self.primary, self.secondary

    @property
    def letter_fields(self) -> tuple[Field, ...]:
        return *self.summary_fields, self.term_field

    def in_term(self, term: str) -> Settings:
        """Return a copy that assigns ``term`` to students who have no current term yet."""
        return replace(
            self, term_field=replace(self.term_field, format=constant_formatter(term))
        )

    def with_attribute_ids(self, ids: Mapping[str, int]) -> Settings:
        """Return a copy with the letter fields in ``ids`` remapped in all three passes."""
        current_ids = {field.column: field.attribute_id for field in self.letter_fields}
        if unknown_fields := set(ids) - set(current_ids):
            raise RollbookError(
                f"there are no letter fields {', '.join(sorted(unknown_fields))}"
            )
        id_mapping = {
            old_id: ids.get(column, old_id) for column, old_id in current_ids.items()
        }
        if len(set(id_mapping.values())) < len(id_mapping):
            raise RollbookError("two letter fields cannot share one attribute")

        def remap_fields(*fields: Field) -> tuple[Field, ...]:
            return tuple(
                replace(f, attribute_id=id_mapping[f.attribute_id]) for f in fields
            )

        return replace(
            self,
            summary_fields=remap_fields(*self.summary_fields),
            term_field=remap_fields(self.term_field)[0],
            primary=replace(self.primary, fields=remap_fields(*self.primary.fields)),
            secondary=replace(
                self.secondary, fields=remap_fields(*self.secondary.fields)
            ),
        )


DEFAULTS = Settings()
