"""Six synthetic customers, one per rule segment, covering a two-row order, a refund, a missing amount and a tie."""

from datetime import date

AS_OF = date(2026, 2, 26)

PURCHASES_CSV = """\
customer_id,order_id,purchase_date,order_value
A,a1,2026-02-26,100.00
A,a1,2026-02-26,50.00
A,a2,2026-01-10,200.00
A,a3,2025-12-01,300.00
A,a4,2025-11-01,150.00
A,a5,2025-10-01,200.00
B,b1,2025-11-18,400.00
B,b2,2025-09-01,100.00
B,b3,2025-08-01,200.00
B,b4,2025-07-01,100.00
C,c1,2026-02-21,40.00
D,d1,2025-08-10,250.00
D,d2,2025-06-01,300.00
D,d3,2025-05-01,-50.00
E,e1,2025-02-26,20.00
E,e2,2025-01-01,
F,f1,2026-01-27,60.25
F,f2,2026-01-01,60.25
"""
