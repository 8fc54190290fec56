"""Exception types and argument validation."""


class CohortLabError(Exception):
    """Base class for all cohortlab errors."""


class InvalidArgument(CohortLabError, ValueError):
    """A parameter, path or setting is invalid."""


class NotEnoughData(CohortLabError, ValueError):
    """The input has too little usable data for ranking or training."""


class EmptyFoldError(CohortLabError, ValueError):
    """A cross-validation fold has no examples, so the mean accuracy would be meaningless."""


class SlotMismatchError(CohortLabError, ValueError):
    """The clusters do not match those used to train a model or to aggregate a store's scores."""


def require_integer(name: str, value: object, minimum: int) -> None:
    """Raise ``InvalidArgument`` unless ``value`` is an integer of at least ``minimum``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise InvalidArgument(
            f"{name} must be a whole number from {minimum}, not {value!r}"
        )
