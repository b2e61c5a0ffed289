"""Lease-based locking that allows one writer per table, even across applications.

The lock is a single token in the table's directory, whose name encodes the expiry time and holder.
Acquiring, renewing and releasing it are atomic renames, so only one contender can succeed. If the
holder crashes, it stops renewing, the lease expires and the next writer acquires it.
"""

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from wattline.sources.filesystem import Folder

# How long a lease stays valid without renewal. Clock skew must be much smaller than this.
LEASE_DURATION_CONF_KEY = "spark.wattline.leaseSeconds"
LEASE_WAIT_CONF_KEY = "spark.wattline.leaseWaitSeconds"

_LEASE_FOLDER = "_lease"
_LEASE_FILE_PREFIX = "until-"
_UNLOCKED_FILE_NAME = f"{_LEASE_FILE_PREFIX}0-nobody"
_POLL_INTERVAL_SECONDS = 0.05

_held_leases: ContextVar[frozenset[str]] = ContextVar(
    "held_leases", default=frozenset()
)


class TableBusyError(RuntimeError):
    """Raised when another writer holds the table's lease."""


@contextmanager
def sole_writer(table: Folder) -> Iterator[None]:
    """Acquire and hold a table's lease, waiting if necessary. Reentrant within a thread."""
    if table.path in _held_leases.get():
        yield
        return
    lease = _Lease(table)
    lease.take(float(table.spark.conf.get(LEASE_WAIT_CONF_KEY, "600")))
    stop_event = threading.Event()
    renewal_thread = threading.Thread(
        target=lease.renew_until, args=[stop_event], daemon=True
    )
    renewal_thread.start()
    context_token = _held_leases.set(_held_leases.get() | {table.path})
    try:
        yield
    finally:
        _held_leases.reset(context_token)
        stop_event.set()
        renewal_thread.join()
        was_still_held = lease.pass_on(_UNLOCKED_FILE_NAME)
    if not was_still_held:
        raise TableBusyError(
            f"the lease of {table.path} ran out during a write; check its keys"
        )


class _Lease:
    def __init__(self, table: Folder):
        self._table = table
        self._term = float(table.spark.conf.get(LEASE_DURATION_CONF_KEY, "300"))
        self._holder = f"{table.spark.sparkContext.applicationId}-{uuid.uuid4().hex}"
        self._token = _UNLOCKED_FILE_NAME

    def take(self, timeout_seconds: float) -> None:
        if not self._table.exists(_LEASE_FOLDER):
            # If two writers race, the loser's temp directory is moved inside the winner's,
            # where it is ignored because it lacks the token prefix.
            temp_dir = f"{_LEASE_FOLDER}-{self._holder}"
            self._table.make_folder(f"{temp_dir}/{_UNLOCKED_FILE_NAME}")
            self._table.try_rename(temp_dir, _LEASE_FOLDER)
        deadline = time.monotonic() + timeout_seconds
        while True:
            tokens = [
                n
                for n in self._table.names_in(_LEASE_FOLDER)
                if n.startswith(_LEASE_FILE_PREFIX)
            ]
            self._token = max(tokens, default=_UNLOCKED_FILE_NAME)
            _, expires_at, holder = self._token.split("-", 2)
            if float(expires_at) < time.time() and self._renew():
                return
            if time.monotonic() >= deadline:
                raise TableBusyError(
                    f"{holder} is writing {self._table.path}; nothing was stored"
                )
            time.sleep(_POLL_INTERVAL_SECONDS)

    def renew_until(self, stop_event: threading.Event) -> None:
        while not stop_event.wait(self._term / 10):
            self._renew()

    def pass_on(self, new_token: str) -> bool:
        old_path = f"{_LEASE_FOLDER}/{self._token}"
        new_path = f"{_LEASE_FOLDER}/{new_token}"
        if is_renamed := self._table.try_rename(old_path, new_path):
            self._token = new_token
        return is_renamed

    def _renew(self) -> bool:
        return self.pass_on(
            f"{_LEASE_FILE_PREFIX}{time.time() + self._term:.3f}-{self._holder}"
        )
