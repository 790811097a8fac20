from decimal import Decimal
from relsnap.plans import dump_report
from relsnap.session import scratch_dir

#: A made-up dump: repeated customers, an order that nobody knows, a rejected product, and spellings that differ.
DUMP = r"""CREATE TABLE `customers` (
  `customerNumber` bigint NOT NULL,
  `country` varchar(50)
);
insert into customers(customerNumber,country) values
(1,'norway  '),
(1,'Norway'),
(2,'NORWAY '),
(3,NULL);
CREATE TABLE `orders` (
  `orderNumber` bigint NOT NULL,
  `customerNumber` bigint
);
insert into orders(orderNumber,customerNumber) values
(10,1),
(11,2),
(12,3);
CREATE TABLE `products` (
  `productCode` varchar(5) NOT NULL,
  `productLine` varchar(50)
);
insert into products(productCode,productLine) values
('A1','Ships'),
('a1 ','Boats'),
('B2','ships '),
('C3too long','Cars');
CREATE TABLE `orderdetails` (
  `orderNumber` bigint NOT NULL,
  `productCode` varchar(15) NOT NULL,
  `quantityOrdered` int,
  `priceEach` decimal(10,2)
);
insert into orderdetails(orderNumber,productCode,quantityOrdered,priceEach) values
(10,'A1','2','1.50'),
(10,'a1','1','1.00'),
(11,'A1 ','1','10.00'),
(11,'B2','1','5.00'),
(12,'B2','1',NULL),
(99,'C3too long','3','1.00'),
(99,'cut');
"""


def test_report_of_a_made_up_dump(spark):
    lines = spark.createDataFrame([("shop.sql", i, bytearray(line.encode())) for i, line in enumerate(DUMP.splitlines(), 1)],
                                  "dump_file string, line_no long, raw binary")
    out = scratch_dir(spark, "test-report")
    for _ in range(2):
        found = {(r["product_line"], r["country"]): tuple(r)[2:] for r in dump_report.report_from_dump(spark, lines, out).collect()}
        assert found == {
            ("Boats", "NORWAY"): (3, 2, Decimal("14.00")), ("ships", "NORWAY"): (1, 1, Decimal("5.00")),
            ("ships", None): (1, 1, None), (None, None): (1, 1, Decimal("3.00"))}
    assert spark.sql("select count(*) from dump_sales_lines").first()[0] == 6
