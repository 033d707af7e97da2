"""stockroom: warehouse operations on Spark DataFrames.

Validates inbound deliveries, puts goods away by temperature and best fit,
keeps stock and capacity balances, merges master data under guard rules,
fulfils customer orders, builds pick lists, keeps an audit log and writes
stock, capacity and exception reports -- for all lines of many warehouse
sites in one Spark job.
"""

from stockroom.plans.warehouse import Warehouse, read_warehouse
from stockroom.session import build_session, work_dir

__all__ = ["Warehouse", "read_warehouse", "build_session", "work_dir"]
