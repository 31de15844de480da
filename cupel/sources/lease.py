"""Lease-based locking that prevents concurrent writes and never needs a manual unlock."""

import logging
import threading
import time
import uuid
from typing import Protocol

from py4j.protocol import Py4JError

from cupel.errors import TableBusyError

log = logging.getLogger(__name__)

LEASE_SECONDS = 60.0
_RENEWALS_PER_LEASE = 12
_MAX_MISSED_RENEWALS = 2


class LeaseStore(Protocol):
    """A store of named entries and their modification times, shared by all runs."""

    def write_text(self, name: str, content: str) -> None: ...

    def modified(self, pattern: str) -> dict[str, float]: ...

    def discard(self, name: str) -> None: ...


class Lease:
    """An exclusive write lock on one target, stored as a file or row and renewed in the background.

    A run writes its own claim and then checks for other runs' claims and leases. If two runs start
    concurrently, at least one sees the other, so no atomic file operation is needed. The entries
    of a killed run are no longer renewed and expire after `seconds`.
    """

    def __init__(
        self,
        storage: LeaseStore,
        folder: str,
        target: str,
        seconds: float = LEASE_SECONDS,
    ):
        self._storage = storage
        self._folder = folder
        self._target = target
        self._seconds = seconds
        self._renewal_seconds = seconds / _RENEWALS_PER_LEASE
        prefix = f"{folder}/{uuid.uuid4().hex}"
        self._claim = f"{prefix}.claim"
        self._lease = f"{prefix}.lease"
        self._writing = threading.Lock()
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._keep_renewed, daemon=True)

    def __enter__(self) -> "Lease":
        """Acquire the lease. Raise if another run is active, or wait for a stale one to expire."""
        while (age := self._youngest_rival(self._claim, "*")) < self._seconds:
            self._storage.discard(self._claim)
            if age < _MAX_MISSED_RENEWALS * self._renewal_seconds:
                raise self._busy()
            log.info("waiting for the lease on %s to run out", self._target)
            time.sleep(min(self._renewal_seconds, self._seconds - age))
        self._write(self._lease)
        self._renewer.start()
        return self

    def __exit__(self, *_) -> None:
        self._released.set()
        self._renewer.join()
        self._storage.discard(self._lease)
        self._storage.discard(self._claim)

    def confirm(self) -> None:
        """Renew the lease, and raise `TableBusyError` if another run has acquired one.

        Call this right before publishing, since the lease may have expired while the run stalled.
        Claims are ignored, so another run's rejected attempt to acquire cannot fail this run.
        """
        if self._youngest_rival(self._lease, "*.lease") < self._seconds:
            raise self._busy()

    def _youngest_rival(self, own_entry: str, pattern: str) -> float:
        """Write `own_entry` and return the newest competing entry's age, by the store's clock."""
        self._write(own_entry)
        mtimes = self._storage.modified(f"{self._folder}/{pattern}")
        now = mtimes.pop(own_entry)
        other_mtimes = (
            ts for name, ts in mtimes.items() if name.endswith((".claim", ".lease"))
        )
        return now - max(other_mtimes, default=float("-inf"))

    def _write(self, name: str) -> None:
        with self._writing:
            self._storage.write_text(name, self._target)

    def _busy(self) -> TableBusyError:
        return TableBusyError(f"another run is writing {self._target}")

    def _keep_renewed(self) -> None:
        while not self._released.wait(self._renewal_seconds):
            try:
                self._write(self._lease)
            except Py4JError:
                log.warning(
                    "could not renew the lease on %s", self._target, exc_info=True
                )
