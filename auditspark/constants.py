"""Fixed vocabularies of the audit-log model.

These values define the semantics of the features and must not drift: the
sensitive-action lists, the name keywords used to recognise network calls, the
action-class word lists, the forest feature vectors, and the textual tokens
that the CSV export uses to mean "missing".
"""

from __future__ import annotations

# Services that get their own feature table, risk score and forest.
SERVICES = ("iam", "s3", "vpc", "cloudtrail")

# Textual missing-value tokens: a value equal to one of these (exactly, case
# sensitive, no trimming) is treated as null when events are read.
NA_TOKENS = (
    "", "None", "null", "NULL", "NaN", "nan", "-NaN", "-nan", "NA", "N/A",
    "n/a", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
)

# The shorter token list used by the error-share stand-in score of the
# evaluation jobs.
SHORT_NA_TOKENS = (
    "", "None", "null", "NULL", "NaN", "nan", "NA", "N/A", "n/a", "<NA>",
    "#N/A", "#NA",
)

# Lower-case eventName keywords that make a vpc.amazonaws.com call a network
# (vpc) call; other calls from that host are ec2_other.
VPC_KEYWORDS = (
    "vpc", "subnet", "securitygroup", "networkacl", "route", "internetgateway",
    "vpnconnection", "vpngateway", "customergateway", "dhcpoptions",
    "egressonlyinternetgateway", "natgateway", "transitgateway", "prefixlist",
    "endpoint", "peeringconnection", "networkinterface", "flowlog",
    "trafficmirror",
)

# The evaluation variant of the vpc test knows only these six keywords.
VPC_KEYWORDS_SIX = (
    "vpc", "subnet", "securitygroup", "networkacl", "route", "internetgateway",
)

# Sensitive actions per service (exact eventName match).
SENSITIVE_ACTIONS = {
    "iam": (
        "CreateUser", "DeleteUser", "CreateAccessKey", "DeleteAccessKey",
        "UpdateAccessKey", "AttachUserPolicy", "DetachUserPolicy",
        "CreatePolicy", "DeletePolicy", "UpdateAssumeRolePolicy",
        "DeactivateMFADevice", "DeleteAccountPasswordPolicy", "PutUserPolicy",
        "DeleteUserPolicy", "AddUserToGroup", "RemoveUserFromGroup",
        "ChangePassword",
    ),
    "s3": (
        "PutBucketAcl", "PutBucketPolicy", "DeleteBucketPolicy",
        "PutBucketEncryption", "DeleteBucketEncryption", "PutBucketVersioning",
        "DeleteBucket", "PutBucketPublicAccessBlock",
        "DeleteBucketPublicAccessBlock", "PutBucketLogging",
        "DeleteBucketLogging", "PutBucketReplication",
        "DeleteBucketReplication",
    ),
    "vpc": (
        "AuthorizeSecurityGroupIngress", "RevokeSecurityGroupIngress",
        "AuthorizeSecurityGroupEgress", "RevokeSecurityGroupEgress",
        "CreateSecurityGroup", "DeleteSecurityGroup", "CreateVpc", "DeleteVpc",
        "CreateSubnet", "DeleteSubnet", "CreateNetworkAcl", "DeleteNetworkAcl",
        "CreateRouteTable", "DeleteRouteTable", "CreateInternetGateway",
        "DeleteInternetGateway", "AttachInternetGateway",
        "DetachInternetGateway", "CreateVpnConnection", "DeleteVpnConnection",
        "ModifyVpcAttribute",
    ),
    "cloudtrail": (
        "StopLogging", "DeleteTrail", "UpdateTrail", "PutEventSelectors",
        "PutInsightSelectors", "CreateTrail", "StartLogging",
    ),
}

# Action classes counted per service: eventName contains one of the words,
# ignoring case. Keys are the counter column names, in feature order.
EVENT_CLASSES = {
    "iam_user_management": ("User", "Group", "Role", "Policy"),
    "iam_authentication": ("Login", "Password", "MFADevice", "AssumeRole"),
    "iam_permission_changes": ("Attach", "Detach", "Put", "Update"),
    "s3_bucket_operations": ("Bucket",),
    "s3_object_operations": ("Object", "Get", "Put", "Delete"),
    "s3_security_changes": ("Acl", "Policy", "Encryption", "PublicAccess"),
    "vpc_security_group_changes": ("SecurityGroup",),
    "vpc_network_changes": ("Vpc", "Subnet", "Route", "Network", "InternetGateway"),
    "vpc_connectivity_changes": ("Vpn", "Connection", "Gateway"),
    "cloudtrail_logging_changes": ("Logging", "Trail"),
    "cloudtrail_config_changes": ("Update", "Create", "Delete", "Put"),
}

# Sensitive actions of the dataset profile (one list across services).
PROFILE_SENSITIVE_ACTIONS = (
    "CreateUser", "DeleteUser", "CreateAccessKey", "DeleteAccessKey",
    "PutBucketAcl", "PutBucketPolicy", "DeleteBucket",
    "AuthorizeSecurityGroupIngress", "CreateSecurityGroup", "StopLogging",
    "DeleteTrail", "RunInstances",
)

# Forest feature vectors per service, in vector order.
FOREST_FEATURES = {
    "iam": (
        "iam_unique_ips", "iam_authentication", "iam_root_activity",
        "iam_sensitive_actions", "iam_has_errors", "iam_sensitive_ratio",
        "iam_error_ratio", "iam_user_management", "iam_permission_changes",
    ),
    "s3": (
        "s3_sensitive_actions", "s3_security_changes", "s3_sensitive_ratio",
        "s3_weekend_activity", "s3_total_events", "s3_has_errors",
        "s3_unique_ips", "s3_error_ratio",
    ),
    "vpc": (
        "vpc_sensitive_actions", "vpc_total_events", "vpc_sensitive_ratio",
        "vpc_security_group_changes", "vpc_night_activity", "vpc_unique_ips",
        "vpc_has_errors", "vpc_root_activity", "vpc_network_changes",
    ),
    "cloudtrail": (
        "cloudtrail_total_events", "cloudtrail_sensitive_actions",
        "cloudtrail_sensitive_ratio", "cloudtrail_has_errors",
        "cloudtrail_error_ratio", "cloudtrail_logging_changes",
        "cloudtrail_config_changes",
    ),
}

# Actions of the anomaly-type rules, by service and kind.
RULE_ACTIONS = {
    "iam": {
        "normal": ("GetUser", "ListUsers", "ListRoles", "GetAccountSummary",
                   "ListPolicies", "GetRole", "SimulatePolicy", "ListGroups"),
        "sensitive": ("CreateUser", "DeleteUser", "CreateAccessKey",
                      "DeleteAccessKey", "AttachUserPolicy", "DetachUserPolicy",
                      "PutUserPolicy", "UpdateAssumeRolePolicy",
                      "CreatePolicyVersion"),
        "anomalous": ("CreateLoginProfile", "UpdateLoginProfile",
                      "ChangePassword", "DeactivateMFADevice",
                      "DeleteAccountPasswordPolicy"),
    },
    "s3": {
        "normal": ("ListBuckets", "GetBucketLocation", "GetObject",
                   "ListObjects", "GetBucketAcl", "GetBucketPolicy",
                   "HeadBucket"),
        "sensitive": ("PutBucketAcl", "PutBucketPolicy", "DeleteBucketPolicy",
                      "PutBucketEncryption", "DeleteBucketEncryption",
                      "PutBucketVersioning", "DeleteBucket"),
        "anomalous": ("DeleteObject", "DeleteObjects",
                      "PutBucketPublicAccessBlock",
                      "DeleteBucketPublicAccessBlock"),
    },
    "vpc": {
        "normal": ("DescribeSecurityGroups", "DescribeVpcs", "DescribeSubnets",
                   "DescribeNetworkInterfaces", "DescribeRouteTables"),
        "sensitive": ("AuthorizeSecurityGroupIngress",
                      "RevokeSecurityGroupIngress", "CreateSecurityGroup",
                      "DeleteSecurityGroup", "CreateVpc", "DeleteVpc",
                      "CreateSubnet"),
        "anomalous": ("ModifyVpcAttribute", "ReplaceRoute",
                      "ReplaceNetworkAclEntry", "CreateNetworkAclEntry",
                      "DeleteNetworkAclEntry"),
    },
    "cloudtrail": {
        "normal": ("DescribeTrails", "GetTrailStatus", "LookupEvents"),
        "sensitive": ("UpdateTrail", "CreateTrail", "PutEventSelectors"),
        "anomalous": ("StopLogging", "DeleteTrail", "PutInsightSelectors"),
    },
}

# Known attack sequences, in order: (eventName, whether the call fails, or None for either, times).
ATTACK_SEQUENCES = {
    "credential_stuffing": (("GetUser", True, 15), ("GetUser", False, 5)),
    "data_exfiltration": (("ListBuckets", None, 1), ("GetBucketLocation", None, 1), ("ListObjects", None, 1),
                          ("GetObject", None, 7)),
    "crypto_mining": (("RunInstances", None, 10),),
    "persistence": (("CreateUser", None, 1), ("CreateAccessKey", None, 1), ("AttachUserPolicy", None, 1),
                    ("PutUserPolicy", None, 1), ("CreatePolicy", None, 1), ("AttachUserPolicy", None, 1)),
    "evasion": (("DescribeTrails", None, 1), ("StopLogging", None, 1), ("DeleteTrail", None, 1)),
}

# Actions that switch an account's audit logging off and on.
LOGGING_OFF = ("StopLogging", "DeleteTrail")
LOGGING_ON = ("StartLogging", "CreateTrail")

# Default suspicious source IPs of the geographic rule, used when no watch
# list table is given.
DEFAULT_SUSPICIOUS_IPS = ("185.220.101.4", "45.155.205.233", "91.219.236.197")

# Risk categories: score in [0, 30] LOW, (30, 70] MEDIUM, (70, 100] HIGH.
RISK_LOW_MAX = 30.0
RISK_MEDIUM_MAX = 70.0

# Isolation forest defaults.
FOREST_TREES = 100
FOREST_SAMPLE_SIZE = 256
FOREST_CONTAMINATION = 0.05
FOREST_SEED = 42
EULER_GAMMA = 0.5772156649
