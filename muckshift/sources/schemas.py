"""Declared schemas of the legacy source tables.

Reading with a declared schema avoids schema inference, fixes the column
types every job relies on and makes a drifted source fail at the scan instead
of deep inside a join. Column names are lower case; legacy names such as
``DevID`` and ``devid`` are the same column.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """``"name type, name type"`` as a StructType of nullable fields."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


LEGACY_SCHEMAS: dict[str, T.StructType] = {
    "member_info": _schema(
        "user_id string, user_name string, mobile string, msn string, join_date string, "
        "ext_int_9 int, ext_string_9 string, pwd string, state int"),
    "tbl_enterprise_info": _schema(
        "id string, unitname string, unittype int, province string, city string, area string, "
        "lng string, lat string, address string, gluserid string, xguserid string, addtime string"),
    "tbl_vehicleinfo": _schema(
        "cid bigint, no string, vtype int, state int, transfer_state int, isecocar int, "
        "add_man string, modify_man string, add_time string, modify_time string"),
    "tbl_uservehicle": _schema("cid bigint, devid string, grpid string"),
    "tbl_devinfo": _schema(
        "devid string, sn string, type bigint, status bigint, tflag bigint, dflag bigint, "
        "cfgid bigint, platformtype string, addtime string"),
    "tbl_posinfo": _schema(
        "devid string, lng double, lat double, speed double, direction int, "
        "time timestamp_ntz, recvtime timestamp_ntz"),
    "tbl_dregs_source_location": _schema(
        "id string, name string, short_name string, type int, departmentid string, "
        "sgunitid string, jsunitid string, address string, longitude double, latitude double, "
        "radius double, qyscope string, state int, grade_type string, djuserid string, "
        "prj_id string, add_datetime string, cancel_datetime string, modifytime string"),
    "tbl_transportation_contract": _schema(
        "id string, buildingsiteid string, disposaltype int, garbagetype string, "
        "transstartdate string, tranenddate string, startdate string, enddate string, "
        "djuserid string, qruserid string, addtime string, confirmtime string"),
    "tbl_twoway_reg_card": _schema(
        "id string, cid bigint, applyid string, transid string, buildingsiteid string, "
        "drivingline string, lng string, lat string, garbagetype string, begindate string, "
        "enddate string, lssuingdate string, start_type boolean, end_type boolean, state int, "
        "addtime string"),
    "tbl_credit_illegal_details_interface": _schema(
        "id bigint, sn string, cid bigint, no string, company_name string, driver_name string, "
        "driver_card string, dept_id string, user_id string, supervisionunit_id string, "
        "wgbs string, wgbs_desc string, violation_location string, violation_time string, "
        "penalty_info string, en_score double, car_driver_score double, en_final_score double, "
        "car_driver_final_score double, score_year string, state int, is_app int, "
        "penalty_amount double, enforcer_id string, enforcer_name string, create_time string, "
        "remarks string"),
    "tbl_credit_illegal_photo": _schema(
        "credit_illegal_details_interface_id bigint, type int, photo_url string"),
    "tbl_supervisionunit": _schema(
        "id string, unitname string, parentid string, deptid string, state string, lng string, "
        "lat string, phone string, djuserid string, xguserid string, addtime string, "
        "modifytime string"),
}

LEGACY_TABLES: tuple[str, ...] = tuple(LEGACY_SCHEMAS)
