"""Select a task's compute device: the GPU that Spark assigned to it, or the CPU."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark import TaskContext

# Copies an array to the device. NumPy functions then dispatch to that device's array library.
ToDevice = Callable[[np.ndarray], np.ndarray]


def get_task_gpu() -> int | None:
    """Return the id of the GPU assigned via `spark.task.resource.gpu.amount`, or None."""
    gpus = TaskContext.get().resources().get("gpu")
    return int(gpus.addresses[0]) if gpus and gpus.addresses else None


@contextmanager
def on_device(gpu: int | None) -> Iterator[ToDevice]:
    """Select the given GPU via CuPy, or the CPU if `gpu` is None, and yield its `ToDevice`."""
    if gpu is None:
        yield np.asarray
        return
    try:
        import cupy
    except ImportError as exc:
        raise ImportError(
            "Install CuPy on the executors to train on their GPUs."
        ) from exc
    with cupy.cuda.Device(gpu):
        yield cupy.asarray
