"""Business reports on sales, payments, deliveries and customers.

Items, payments and reviews are aggregated to order grain before being joined to orders or each other. This prevents
join fan-out from inflating amounts, replaces distinct order counts with plain counts, and reduces shuffle skew
from very large orders.
"""
