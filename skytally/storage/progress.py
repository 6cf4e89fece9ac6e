"""Track the completed steps of each batch so that a restarted job can skip them."""

from skytally.storage import files


class ProgressTracker:
    """Records step completion as empty marker files under ``<output>/_progress``."""

    def __init__(self, output: str):
        self._folder = f"{output}/_progress"

    def has(self, batch_id: int, step: str) -> bool:
        """Return whether a step is marked complete for a batch."""
        return files.exists(f"{self._folder}/{step}/{batch_id}")

    def mark(self, batch_id: int, step: str) -> None:
        """Mark a step complete for a batch."""
        files.write_bytes_atomic(f"{self._folder}/{step}/{batch_id}", b"")

    def finished(self, step: str) -> list[int]:
        """Return the sorted IDs of the batches that have completed a step."""
        return sorted(map(int, files.names(f"{self._folder}/{step}")))
