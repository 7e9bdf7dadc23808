"""Run parameters: sources, tenants, date window, mode and cipher key."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, timedelta, timezone
from enum import StrEnum

EC = "EC"
PE = "PE"
SOURCES = (EC, PE)

# The tenant that holds each ERP source's live data, and the language of live lookup texts.
LIVE_TENANTS = {EC: "300", PE: "400"}
LIVE_LANGUAGE = "S"

# UTC offset of the business time zone.
LOCAL_OFFSET_HOURS = -5


@dataclass(frozen=True)
class DateWindow:
    """A date range with inclusive start and end."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the window starts on {self.start}, after its end on {self.end}"
            )

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    @classmethod
    def trailing(cls, today: date, lookback_days: int) -> DateWindow:
        """Return the reprocessing window covering `today` and the preceding `lookback_days` days."""
        return cls(today - timedelta(days=lookback_days), today)

    def last_day(self) -> DateWindow:
        return DateWindow(self.end, self.end)

    def whole_months(self) -> DateWindow:
        days_in_month = monthrange(self.end.year, self.end.month)[1]
        return DateWindow(
            self.start.replace(day=1), self.end.replace(day=days_in_month)
        )

    def covers(self, other: DateWindow) -> bool:
        return self.start <= other.start and other.end <= self.end

    def overlaps(self, other: DateWindow) -> bool:
        return self.start <= other.end and other.start <= self.end


# Earliest date in the business's records.
HISTORY_START = date(2020, 1, 1)

# Defaults for trial runs, which persist nothing: the sample extract's date range and its dummy cipher keys.
SAMPLE_PERIOD = DateWindow(HISTORY_START, date(2023, 4, 30))
SAMPLE_TODAY = SAMPLE_PERIOD.end
SAMPLE_KEY = "mart-sample-key1"
SAMPLE_NEXT_KEY = "mart-sample-key2"


class Mode(StrEnum):
    """An operational run reads only the current web cost feed; a reprocess run also reads the historical feed."""

    OPERATIONAL = "operational"
    REPROCESS = "reprocess"


@dataclass(frozen=True)
class RunSettings:
    """Settings shared by all loads in a run, validated on creation before anything is written.

    If no window is given, the run loads all history up to today. Runs that persist encrypted data
    require `cipher_key`.
    """

    sources: tuple[str, ...] = SOURCES
    window: DateWindow | None = None
    mode: Mode = Mode.REPROCESS
    tenants: Mapping[str, str] = field(default_factory=LIVE_TENANTS.copy)
    cipher_key: str | None = field(default=None, repr=False)
    run_ts: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if not self.sources or not set(self.sources) <= set(SOURCES):
            raise ValueError(f"sources must be among {SOURCES}, not {self.sources!r}")
        if self.mode not in tuple(Mode):
            raise ValueError(
                f"mode must be one of {', '.join(Mode)}, not {self.mode!r}"
            )
        if not set(self.tenants) <= set(SOURCES) or not all(self.tenants.values()):
            raise ValueError(
                f"tenants must map sources among {SOURCES} to tenant codes"
            )
        if self.run_ts.tzinfo is None:
            raise ValueError("the run timestamp needs a time zone")
        if self.cipher_key is not None:
            check_cipher_key(self.cipher_key)

    def completed(self, is_trial: bool) -> RunSettings:
        """Return a copy with defaults applied to unset values."""
        today = SAMPLE_TODAY if is_trial else local_today(self.run_ts)
        window = self.window or DateWindow(HISTORY_START, today)
        return replace(
            self,
            window=window,
            cipher_key=resolve_cipher_key(self.cipher_key, is_trial),
        )


def resolve_run_date(run_date: date | None, is_trial: bool) -> date:
    """Return `run_date`, defaulting to the sample's last day for trial runs and the current local date otherwise."""
    return run_date or (SAMPLE_TODAY if is_trial else local_today(datetime.now(UTC)))


def resolve_cipher_key(
    key: str | None, is_trial: bool, trial_key: str = SAMPLE_KEY
) -> str | None:
    """Return `key`. Only trial runs fall back to the sample key, since it would decrypt real data to null."""
    return trial_key if key is None and is_trial else key


def month_start_before(today: date, months: int) -> date:
    """Return the first day of the month that is `months` months before `today`."""
    year, month = divmod(today.year * 12 + today.month - 1 - months, 12)
    return date(year, month + 1, 1)


def check_cipher_key(key: str | None) -> None:
    """Reject a missing or invalid AES key; decryption would otherwise turn every value into null."""
    if key is None:
        raise ValueError("a run that stores its result needs the cipher key")
    if len(key.encode()) not in (16, 24, 32):
        raise ValueError("a cipher key must be 16, 24 or 32 bytes long")


def local_today(now: datetime) -> date:
    """Return the date of `now` in the business time zone."""
    if now.tzinfo is None:
        raise ValueError("the current time needs a time zone")
    return now.astimezone(timezone(timedelta(hours=LOCAL_OFFSET_HOURS))).date()
