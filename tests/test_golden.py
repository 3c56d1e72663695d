"""The cleaning, star schema and reports on a small dirty export whose results are worked out by
hand. All names, addresses and values in the export are made up for the test."""

import os

import pytest
from ordermart.operators import reports as R
from ordermart.operators import star as S

HEADER = (
    "Order ID,Order Date,Customer ID,Product ID,Quantity,Unit Price,Total Amount,Discount,Payment Method,"
    "Order Status,Customer Name,Customer Gender,Customer Age,Country,City,Customer Email,Product Name,"
    "Category,Subcategory,Product Brand,Shipping Address,Delivery Date"
)

DIRTY = HEADER + """
O1,2024-03-15,C1,P1,2,10,18,10,Card,Delivered,Ana,F,30,ES,Vigo,a@example.com,Lamp,Home,Light,Acme,1 Road,2024-03-20
O1,15/03/2024,C1,P2,1,,,,Card,Delivered,Ana," female ",30,ES,Vigo,a@example.com,Mug,Home,Table,Acme,1 Road,
O2,03/04/2024,C2,P1,2.5,20,50,1.015,N/A,Cancelled,Bo,x,,UK,Bath,b@example.com,Lamp,Home,Light,,"2 ""Old"" Road, Bath",junk
O3,12/30/2024,C3,P3,3,0,0,0,Cash,Delivered," Cy ",MALE,50,US," ",c@example.com,Pen,Office,Desk,Bolt,3 Road,2024-12-31
O3,12/30/2024,C3,P3,3,0,0,0,Cash,Delivered," Cy ",MALE,50,US," ",c@example.com,Pen,Office,Desk,Bolt,3 Road,2024-12-31
,2024-03-15,C4,P4,1,500,500,0,Card,Delivered,Di,F,99,FR,Nice,d@example.com,Rug,Home,Floor,Acme,4 Road,2024-03-20
O4,2024-03-15,C4,NULL,1,500,500,0,Card,Delivered,Di,F,99,FR,Nice,d@example.com,Rug,Home,Floor,Acme,4 Road,2024-03-20
O5,2024-03-15,C4,P4,0,500,500,0,Card,Delivered,Di,F,99,FR,Nice,d@example.com,Rug,Home,Floor,Acme,4 Road,2024-03-20
O6,2024-03-15,C4,P4,NaN,500,500,0,Card,Delivered,Di,F,99,FR,Nice,d@example.com,Rug,Home,Floor,Acme,4 Road,2024-03-20
O7,2024-03-15,C4,P4,1,-5,500,0,Card,Delivered,Di,F,99,FR,Nice,d@example.com,Rug,Home,Floor,Acme,4 Road,2024-03-20
O8,31/02/2024,C4,P4,1,4,4,0,Card,Delivered,Di,F,35,FR,Nice,d@example.com,Rug,Home,Floor,Acme,4 Road,2024-03-20
"""


def test_revenue_tie_at_boundary_breaks_by_group_columns(spark):
    fact = spark.createDataFrame(
        [("O1", "B", 1, 10.0), ("O2", "A", 1, 10.0), ("O3", "C", 1, 5.0)],
        "order_id string, product_id string, quantity int, total_revenue double",
    )
    dim = spark.createDataFrame([("A", "a", "x"), ("B", "b", "x"), ("C", "c", "x")], "product_id string, product_name string, category string")
    top = [r.product_id for r in R.top_products(fact, dim, k=1).collect()]
    assert top == ["A"]
    with pytest.raises(ValueError):
        R.top_products(fact, dim, k=0)
    with pytest.raises(ValueError):
        R.top_products(fact, dim, k=101)
    with pytest.raises(ValueError):
        R.top_products(fact, dim, k="5")
