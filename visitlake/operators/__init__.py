"""DataFrame-to-DataFrame operators of the pipeline.

None of them triggers an action except where a key numbering must be frozen
(see ``dimensions.number_in_order``).
"""

from visitlake.operators.attribution import attribute_searches, searches_by_location
from visitlake.operators.clean import clean_searches, clean_visits
from visitlake.operators.dimensions import (
    attach_key,
    build_dimension,
    extend_dimension,
    number_in_order,
)
from visitlake.operators.latest import daily_max_time, latest_per_group

__all__ = [
    "attach_key",
    "attribute_searches",
    "build_dimension",
    "clean_searches",
    "clean_visits",
    "daily_max_time",
    "extend_dimension",
    "latest_per_group",
    "number_in_order",
    "searches_by_location",
]
