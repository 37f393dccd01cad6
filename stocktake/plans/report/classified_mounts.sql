WITH typed AS (
    SELECT
        *,
        -- The filesystem types that count as local disks and as network storage.
        lower(fstype_name) IN (
            'ntfs', 'fat32', 'vfat', 'ext2', 'ext3', 'ext4', 'apfs', 'btrfs', 'dev',
            'fd', 'fdescfs', 'ffs', 'udf', 'ufs', 'xfs', 'zfs', 'vmfs'
        ) AS local_type,
        lower(fstype_name) IN ('nfs', 'nfs4', 'cifs', 'smb', 'smbfs', 'dfsfuse_dfs', 'objfs')
            AS remote_type,
        CASE
            WHEN label = mountpoint THEN 'WIN'
            WHEN label IS NULL OR mountpoint IS NOT NULL THEN 'NIX'
        END AS style
    FROM mountpoints
)
SELECT
    *,
    (NOT remote_type AND NOT starts_with(filesystem, '\\')) IS TRUE AS counted_disk,
    (style = 'WIN' AND contains(mountpoint, ':') AND filesystem IS NULL) IS TRUE AS windows_local,
    (style = 'WIN' AND contains(mountpoint, '\\') AND fstype_name IS NOT NULL) IS TRUE
        AS windows_remote,
    (style = 'NIX' AND local_type IS NOT FALSE) IS TRUE AS unix_local,
    (style = 'NIX' AND remote_type) IS TRUE AS unix_remote
FROM typed
