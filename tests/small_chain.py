"""A synthetic delivery small enough to verify by hand, with one test case per load rule."""

import csv
from pathlib import Path

from starhouse.model.feeds import FEEDS
from tests.feeds import write_feeds

FILES = {
    "members": """\
Id,Name,MembershipType,JoinDate,ExpirationDate
M1,Ann Lee,Gold,02/01/2023,12/01/2024
M2,"Bo O'Day",Silver,2023-1-6,29/02/2024
M3,Cy Bad,Bronze,31/02/2023,01/01/2024
M3,Cy Roe,Bronze,1/3/2023,01/01/2024
M1,Ann Again,Platinum,03/01/2023,12/01/2024
""",
    "marketing": """\
CampaignID,TargetAudience,StoreID,CampaignStartDate,CampaignEndDate
C1,"Silver,Gold",S1,01/01/2023,31/01/2023
C2,Gold,S2,01/01/2023,
C3,Bronze,S2,01/01/2023,31/12/2023
""",
    "preferences": """\
MemberID,Preference
M1,No Ice
M1,No Ice
M2,N/A
,Extra Lime
""",
    "order": """\
OrderID,MemberID,StoreID,CampaignID,OrderDate,SubTotal,Total
O1,M1,S1,C1,05/05/2023,22.00,20.00
O2,M2,S2,C1,2023-05-06,20.00,20.00
O3,M3,S1,,7/5/2023,5.00,5.005
O4,,,,08/05/2023,50.00,50.00
O5,M1,S1,C1,01/09/2023,10.00,10.01
O1,M2,S2,,09/05/2023,99.00,99.00
O6,M1,S3,,31/02/2023,1.00,1.00
""",
    "order_items": """\
OrderID,ItemName,Price
O1,Burger,8.00
O1,Burger,8.00
O2,Burger,9.00
O1,Fries,3.00
O2,Fries,3.00
O2,Soda,2.00
O4,Soda,2.00
O3,Salad,5.00
O5,Burger,3.00
O5,Burger,3.00
O5,Fries,1.50
O5,Fries,1.50
O5,Soda,1.00
,Pie,4.00
O5,,1.00
""",
    "order_status": """\
OrderID,Status,StatusTimestamp
O1,Submitted,05/05/2023 10:00:00
O1,In Progress,05/05/2023 10:20:00
O1,In Progress,05/05/2023 10:05:30
O1,Delivered,05/05/2023 10:30:00
O5,Submitted,01/09/2023
O5,In Progress,1/9/2023 0:10:0
O5,Delivered,01/09/2023 00:40:00
O2,Submitted,06/05/2023 12:00:00
O2,In Progress,06/05/2023 11:58:00
O2,Delivered,06/05/2023 12:10:00
O3,Submitted,07/05/2023 09:00:00
O3,In Progress,07/05/2023 09:05:00
O3,Delivered,2023-05-07 09:30:00
O3,delivered,07/05/2023 09:31:00
O4,,08/05/2023 09:00:00
O4,Submitted,
""",
}

ROW_COUNTS = {
    "dim_dates": 2192,
    "dim_stores": 4,
    "dim_members": 3,
    "dim_campaigns": 3,
    "dim_items": 5,
    "dim_member_preferences": 2,
    "fact_orders": 5,
    "fact_order_items": 13,
    "fact_order_status": 13,
}


def write_csv(output_dir: Path, **extra_lines: str) -> str:
    """Write the delivery as CSV files with CRLF line endings, appending any extra lines keyed by file stem."""
    output_dir.mkdir(exist_ok=True)
    for stem, text in FILES.items():
        (output_dir / f"{stem}.csv").write_text(
            text + extra_lines.get(stem, ""), encoding="utf-8", newline="\r\n"
        )
    return str(output_dir)


def write_parquet(output_dir: Path, **extra_lines: str) -> str:
    """Write the delivery as Parquet feeds, appending any extra CSV lines keyed by CSV file stem."""
    texts = {
        feed.name: FILES[feed.csv_stem] + extra_lines.get(feed.csv_stem, "")
        for feed in FEEDS
    }
    return write_feeds(
        output_dir,
        **{
            name: list(csv.reader(text.splitlines()[1:]))
            for name, text in texts.items()
        },
    )
