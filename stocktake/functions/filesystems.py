"""Column expressions for classifying and sizing mount points.

The report has three definitions of a local disk: one for disk counts, one for Windows-style
storage and one for Unix-style storage. They classify some mounts differently and are kept
separate so that report metrics remain comparable over time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    col,
    length,
    lit,
    lower,
    regexp_substr,
    substr,
    try_divide,
)

from stocktake.functions.hardware import MB_PER_GB

# Lowercase filesystem types classified as local disks and as network storage.
LOCAL_TYPES = [
    "ntfs",
    "fat32",
    "vfat",
    "ext2",
    "ext3",
    "ext4",
    "apfs",
    "btrfs",
    "dev",
    "fd",
    "fdescfs",
    "ffs",
    "udf",
    "ufs",
    "xfs",
    "zfs",
    "vmfs",
]
REMOTE_TYPES = ["nfs", "nfs4", "cifs", "smb", "smbfs", "dfsfuse_dfs", "objfs"]

# The two leading backslashes of a Windows UNC path.
UNC_PREFIX = "\\\\"

_HOST_PATTERN = "[A-Za-z0-9][A-Za-z0-9.-]*+"
_SERVER_PREFIX_PATTERN = rf"^(?:\\\\{_HOST_PATTERN}\\|{_HOST_PATTERN}:/)"


def fstype() -> Column:
    """Return the lowercase filesystem type without trimming whitespace."""
    return lower("fstype_name")


def is_local_disk() -> Column:
    """Match mounts with neither a remote type nor a UNC path. Both fields must be non-null."""
    return ~(fstype().isin(REMOTE_TYPES) | col("filesystem").startswith(UNC_PREFIX))


def is_windows_style() -> Column:
    """Match mounts whose label equals their path, as on Windows, regardless of the device's OS."""
    return col("mountpoint") == col("label")


def is_unix_style() -> Column:
    """Match mounts whose label is null or differs from their path.

    A mount with a label but a null path matches neither style.
    """
    return col("label").isNull() | ~is_windows_style()


def is_windows_local() -> Column:
    """Match drive letters that are not mapped to another filesystem."""
    return (
        is_windows_style()
        & col("mountpoint").contains(":")
        & col("filesystem").isNull()
    )


def is_windows_remote() -> Column:
    """Match Windows-style UNC mounts with a non-null type. May overlap with `is_windows_local`."""
    is_unc_path = col("mountpoint").contains(UNC_PREFIX)
    return is_windows_style() & is_unc_path & col("fstype_name").isNotNull()


def is_unix_local() -> Column:
    """Match Unix-style mounts with a local or null filesystem type."""
    return is_unix_style() & coalesce(fstype().isin(LOCAL_TYPES), lit(True))


def is_unix_remote() -> Column:
    """Match Unix-style mounts with a network filesystem type."""
    return is_unix_style() & fstype().isin(REMOTE_TYPES)


def has_valid_sizes() -> Column:
    """Check whether capacity is positive and free space is between 0 and capacity."""
    return (col("capacity") > 0) & col("free_capacity").between(0, col("capacity"))


def used_fraction() -> Column:
    """Return the fraction of capacity used, from 0 to 1 for mounts with valid sizes."""
    return try_divide(col("capacity") - col("free_capacity"), "capacity")


def mb_to_rounded_gb(megabytes: Column) -> Column:
    """Convert megabytes to whole gigabytes, rounding half away from zero.

    Adding the remainder before dividing gives this rounding using only integer arithmetic.
    """
    return call_function("div", megabytes + megabytes % MB_PER_GB, lit(MB_PER_GB))


def _server_prefix() -> Column:
    return regexp_substr("filesystem", lit(_SERVER_PREFIX_PATTERN))


def remote_host() -> Column:
    r"""Return the lowercase host of ``\\host\path`` or ``host:/path``, or null otherwise."""
    return lower(btrim(_server_prefix(), lit("\\:/")))


def remote_path() -> Column:
    """Return the path after the host and its separator, or null if there is no host."""
    return substr("filesystem", length(_server_prefix()) + 1)
