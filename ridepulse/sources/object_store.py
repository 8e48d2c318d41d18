"""Addressing an S3-compatible object store through Hadoop's S3A connector.

The metric bucket may live on a self-hosted store (path-style addressing, no
TLS). Credentials come from the environment of the process that builds the
session, never from code.
"""

from __future__ import annotations

import os


def s3a_conf(endpoint: str, access_key_env: str = "AWS_ACCESS_KEY_ID",
             secret_key_env: str = "AWS_SECRET_ACCESS_KEY", path_style: bool = True,
             tls: bool | None = None) -> dict[str, str]:
    """``spark.hadoop.fs.s3a.*`` settings for an endpoint; pass them to the session builder.

    TLS follows the endpoint scheme unless ``tls`` is given. Keys whose
    environment variable is unset are left out, so the default credential
    chain applies.
    """
    if tls is None:
        tls = not endpoint.startswith("http://")
    conf = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(tls).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    access, secret = os.environ.get(access_key_env), os.environ.get(secret_key_env)
    if access and secret:
        conf["spark.hadoop.fs.s3a.access.key"] = access
        conf["spark.hadoop.fs.s3a.secret.key"] = secret
    return conf


def bucket_path(bucket: str, prefix: str = "") -> str:
    """``s3a://bucket/prefix`` with single slashes."""
    return f"s3a://{bucket.strip('/')}/{prefix.strip('/')}".rstrip("/")
