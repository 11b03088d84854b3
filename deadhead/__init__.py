"""Find the empty drives that a trucking dispatch system never recorded.

A driver's next leg should start in the city where the previous one ended. When it does not, the
drive in between (a *gap*) is missing from the dispatch records and the driver has not been paid for it.
"""

from deadhead.operators.audit import Audit
from deadhead.operators.scope import Scope
from deadhead.sources.editions import Edition
from deadhead.sources.tables import DispatchTables

__all__ = ["Audit", "DispatchTables", "Edition", "Scope"]
