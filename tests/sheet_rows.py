"""A small inventory sheet: the worked example of the cleaning rules."""

from fleetlens.sources.tables import SHEET_CELLS

HEADER = ["env_type", "corp_id", "group_id", "proc_detail", "proc_id", "usage_type", "server_ip",
          "hostname", "port", "role_type", "db_name", "db_type"]

EXAMPLE = [
    ["prod", "kr", "1", "Pack", "BOXING", "db", "10.0.0.1", "db-a", "1433", "active", "", ""],
    ["", "", "", "", "", "", "10.0.0.2", "db-b", "", "standby", "", ""],
    ["", "", "", "", "", "ap", "10.0.0.10", "ap-a", "8001\n8002", "", "PACK_A\nPACK_B", ""],
    ["", "", "", "", "", "", "", "", "8003", "", "PACK_IF", "IF"],
    ["", "", "", "", "", "", "", "", "", "", "", ""],
    ["", "", "", "", "", "", "10.0.0.999", "", "8004", "", "PACK_C", ""],
    ["", "", "", "", "", "", "", "", "8005", "", "PACK_D", ""],
    ["dev", "", "0", "", "", "db", "10.0.1.1", "dev-a", "1433", "", "DEV_DB", ""],
]


def sheet_df(spark, rows=EXAMPLE, source_file="a.csv", header=HEADER):
    data = []
    for i, r in enumerate(rows, start=1):
        cells = dict(zip(header, r))
        data.append((source_file, i, "uploader", "172.16.0.9", *[cells.get(c, "") for c in SHEET_CELLS]))
    schema = "source_file string, row_no long, upload_userid string, upload_pc_ip string, " + ", ".join(
        f"{c} string" for c in SHEET_CELLS
    )
    return spark.createDataFrame(data, schema)
