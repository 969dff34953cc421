"""Read and write the position history in a relational database using Spark's JDBC source."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tramlake.runtime import is_local_mode, scratch_path
from tramlake.schemas import POSITION_KEY, POSITIONS

URL_SETTING = "spark.tramlake.jdbc.url"
USER_SETTING = "spark.tramlake.jdbc.user"
PASSWORD_SETTING = "spark.tramlake.jdbc.password"
CONNECTIONS_SETTING = "spark.tramlake.jdbc.connections"

_BATCH_ROWS = 1_000
_LOAD_ATTEMPTS = 3
_UNIQUE_VIOLATION = "23505"
_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "smallint": "SMALLINT",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
    "string": "TEXT",
}
_DOUBLES = [name for name, dtype in POSITIONS.items() if dtype == "double"]
_SPECIAL_DOUBLES = "array('NaN', 'Infinity', '-Infinity', '-0.0')"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: URL, credentials and maximum concurrent connections."""

    url: str = field(repr=False)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Load the ``spark.tramlake.jdbc.*`` settings, defaulting to an embedded database."""
        credential_keys = {"user": USER_SETTING, "password": PASSWORD_SETTING}
        credentials = {
            name: spark.conf.get(setting, None)
            for name, setting in credential_keys.items()
        }
        return cls(
            url=spark.conf.get(URL_SETTING, None) or _create_embedded_url(spark),
            credentials={name: value for name, value in credentials.items() if value},
            connections=int(spark.conf.get(CONNECTIONS_SETTING, str(cls.connections))),
        )


def _create_embedded_url(spark: SparkSession) -> str:
    """Return a URL for a new embedded Derby database, private to this JVM as it opens no port."""
    if not is_local_mode(spark):
        raise ValueError(
            f"set {URL_SETTING}: executors cannot reach an embedded database"
        )
    system = spark._jvm.java.lang.System
    if not system.getProperty("derby.stream.error.file"):
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    scratch_uri = urlparse(scratch_path(spark, "database"))
    storage_prefix = "" if scratch_uri.scheme in ("", "file") else "memory:"
    return f"jdbc:derby:{storage_prefix}{scratch_uri.path};create=true"


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


@contextmanager
def _transaction(spark: SparkSession, database: Database) -> Iterator:
    """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
    properties = spark._jvm.java.util.Properties()
    for name, value in database.credentials.items():
        properties.setProperty(name, value)
    driver_manager = spark._jvm.java.sql.DriverManager
    with closing(driver_manager.getConnection(database.url, properties)) as connection:
        connection.setAutoCommit(False)
        try:
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()


def _table_exists(statement, table: str) -> bool:
    connection = statement.getConnection()
    metadata = connection.getMetaData()
    with closing(
        metadata.getTables(None, connection.getSchema(), table, None)
    ) as result_set:
        return any(
            result_set.getString("TABLE_NAME") == table
            for _ in iter(result_set.next, False)
        )


def _is_derby(database: Database) -> bool:
    return database.url.startswith("jdbc:derby:")


def _encode_special_doubles(positions: DataFrame, database: Database) -> DataFrame:
    """Encode NaN, infinity and -0 in ``*_code`` columns for Derby, which cannot store them."""
    if not _is_derby(database):
        return positions.select(*POSITIONS)
    is_special_sql = "NOT abs({0}) < double('inf') OR {0} = 0".format
    encode_sql = (
        f"smallint(nullif(array_position({_SPECIAL_DOUBLES}, string({{}})), 0))".format
    )
    code_exprs = {
        f"{name}_code": f"if({is_special_sql(name)}, {encode_sql(name)}, NULL)"
        for name in _DOUBLES
    }
    value_exprs = {name: f"if({name}_code IS NULL, {name}, NULL)" for name in _DOUBLES}
    encoded_df = positions.selectExpr(
        *POSITIONS, *(f"{sql} AS {name}" for name, sql in code_exprs.items())
    )
    return encoded_df.withColumns(
        {name: expr(sql) for name, sql in value_exprs.items()}
    )


def _decode_special_doubles(df: DataFrame, database: Database) -> DataFrame:
    decode_sql = (
        f"coalesce({{0}}, double(get({_SPECIAL_DOUBLES}, {{0}}_code - 1)))".format
    )
    if _is_derby(database):
        df = df.withColumns({name: expr(decode_sql(name)) for name in _DOUBLES})
    return df.selectExpr(
        *(f"CAST({name} AS {dtype})" for name, dtype in POSITIONS.items())
    )


def _create_table_sql(table: str, df: DataFrame, database: Database) -> str:
    # Spark binds strings as CLOB in Derby, and a VARCHAR column would reject CLOB-typed nulls.
    sql_types = {**_SQL_TYPES, "string": "CLOB"} if _is_derby(database) else _SQL_TYPES
    columns = ", ".join(
        f"{_quote_identifier(name)} {sql_types[dtype]}{' NOT NULL' if name in POSITION_KEY else ''}"
        for name, dtype in df.dtypes
    )
    return f"CREATE TABLE {table} ({columns})"


def _load_and_swap(df: DataFrame, database: Database, table: str) -> None:
    spark = df.sparkSession
    staging_table = _quote_identifier(f"loading_{uuid.uuid4().hex}")
    with _transaction(spark, database) as statement:
        statement.execute(_create_table_sql(staging_table, df, database))
    try:
        # Derby appends to a table under one latch, so concurrent writers only add contention.
        num_writers = 1 if _is_derby(database) else database.connections
        writer = df.write.options(batchsize=_BATCH_ROWS, numPartitions=num_writers)
        writer.jdbc(database.url, staging_table, "append", dict(database.credentials))
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if _is_derby(database)
            else "ALTER TABLE {} RENAME TO {}"
        )
        with _transaction(spark, database) as statement:
            primary_key = ", ".join(map(_quote_identifier, POSITION_KEY))
            statement.execute(
                f"ALTER TABLE {staging_table} ADD PRIMARY KEY ({primary_key})"
            )
            if _table_exists(statement, table):
                statement.execute(f"DROP TABLE {_quote_identifier(table)}")
            statement.execute(
                rename_sql.format(staging_table, _quote_identifier(table))
            )
    except Exception:
        with _transaction(spark, database) as statement:
            statement.execute(f"DROP TABLE {staging_table}")
        raise


def _is_duplicate_key_error(spark: SparkSession, error: Py4JJavaError) -> bool:
    cause = error.java_exception
    is_sql_error = is_instance_of(
        spark.sparkContext._gateway, cause, "java.sql.SQLException"
    )
    return is_sql_error and cause.getSQLState() == _UNIQUE_VIOLATION


def write_positions(
    positions: DataFrame, database: Database, table: str = "vehicles"
) -> None:
    """Overwrite a relational table with ``positions``, keyed on ``(id, timestamp)``.

    Tasks batch-insert into a staging table, then one transaction adds the primary key and swaps it
    in. Readers see either the old rows or the new ones, and a failed transfer changes nothing. If
    an executor is lost just after committing, Spark's task retry inserts duplicates; these violate
    the primary key, and the whole load is retried.
    """
    encoded_df = _encode_special_doubles(positions, database)
    for attempts_left in reversed(range(_LOAD_ATTEMPTS)):
        try:
            return _load_and_swap(encoded_df, database, table)
        except Py4JJavaError as error:
            if not attempts_left or not _is_duplicate_key_error(
                encoded_df.sparkSession, error
            ):
                raise


def _id_range_predicates(statement, table: str, num_partitions: int) -> list[str]:
    """Build predicates that split a table into even partitions, regardless of gaps in its ids."""
    count_result = statement.executeQuery(
        f"SELECT COUNT(*) FROM {_quote_identifier(table)}"
    )
    count_result.next()
    offset_clause = f"OFFSET {max(count_result.getLong(1) // num_partitions, 1)} ROWS FETCH FIRST 1 ROWS ONLY"
    predicates, lower_bound_sql = [], "1 = 1"
    for _ in range(num_partitions - 1):
        remaining_ids_sql = (
            f'SELECT "id" FROM {_quote_identifier(table)} WHERE {lower_bound_sql}'
        )
        boundary_result = statement.executeQuery(
            f"{remaining_ids_sql} ORDER BY 1 {offset_clause}"
        )
        if boundary_result.next():
            predicates.append(
                f'{lower_bound_sql} AND "id" < {boundary_result.getLong(1)}'
            )
            lower_bound_sql = f'"id" >= {boundary_result.getLong(1)}'
    return [*predicates, lower_bound_sql]


def read_positions(
    spark: SparkSession, database: Database, table: str = "vehicles"
) -> DataFrame:
    """Read the whole relational table in parallel, with one id range per connection."""
    with _transaction(spark, database) as statement:
        predicates = _id_range_predicates(statement, table, database.connections)
    df = spark.read.options(preferTimestampNTZ=True, fetchsize=_BATCH_ROWS).jdbc(
        database.url,
        _quote_identifier(table),
        predicates=predicates,
        properties=dict(database.credentials),
    )
    return _decode_special_doubles(df, database)


def jdbc_transfer(
    positions: DataFrame, database: Database, table: str = "vehicles"
) -> DataFrame:
    """Write the position history to a relational table and read it back."""
    write_positions(positions, database, table)
    return read_positions(positions.sparkSession, database, table)
